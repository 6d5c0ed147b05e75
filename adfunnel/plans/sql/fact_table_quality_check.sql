WITH f AS (SELECT * FROM hourly_facts), t AS (
    SELECT count(*) FILTER (WHERE clicks < 0 OR conversion < 0 OR qualified_application < 0 OR disqualified_application < 0) AS negative_count,
           count(*) FILTER (WHERE hours IS NULL OR hours < 0 OR hours > 23) AS hour_out_of_range,
           count(*) FILTER (WHERE job_id IS NULL) AS null_job,
           count(*) FILTER (WHERE (bid_set IS NULL) <> (spend_hour IS NULL)) AS bid_measures_mismatch,
           count(*) FILTER (WHERE clicks = 0 AND spend_hour IS NOT NULL) AS bids_without_clicks,
           count(*) FILTER (WHERE bid_set > spend_hour + 0.005) AS bid_set_above_spend,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM f)) AS repeated_row
    FROM f)
SELECT rule, violations FROM t UNPIVOT (violations FOR rule IN (
    negative_count, hour_out_of_range, null_job, bid_measures_mismatch, bids_without_clicks, bid_set_above_spend, repeated_row))
