-- The hourly windows when the whole raw table is one micro-batch and every window is
-- flushed at the end. DuckDB dialect.
WITH ev AS (SELECT * FROM (SELECT create_time, CASE WHEN regexp_full_match(split_part(ts, '.', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S') END AS ts, job_id, custom_track, bid, publisher_id, campaign_id, group_id, uid FROM tracking) WHERE ts IS NOT NULL AND job_id IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified'))
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end,
       g.job_id, publisher_id, campaign_id, group_id, j.company_id, clicks, conversion, qualified_application, disqualified_application,
       CASE WHEN nb > 0 THEN sign(s) * ((200 * abs(CAST(s AS BIGINT)) + nb) // (2 * nb)) / 100.0 END AS bid_set, CAST(s AS DOUBLE) AS spend_hour
FROM (SELECT time_bucket(INTERVAL 1 HOUR, ts) AS ts, job_id, publisher_id, campaign_id, group_id,
             count(*) FILTER (WHERE custom_track = 'click') AS clicks,
             count(*) FILTER (WHERE custom_track = 'conversion') AS conversion,
             count(*) FILTER (WHERE custom_track = 'qualified') AS qualified_application,
             count(*) FILTER (WHERE custom_track = 'unqualified') AS disqualified_application,
             sum(bid) FILTER (WHERE custom_track = 'click') AS s, count(bid) FILTER (WHERE custom_track = 'click') AS nb
      FROM ev GROUP BY ALL) g
LEFT JOIN job j ON j.id = g.job_id
