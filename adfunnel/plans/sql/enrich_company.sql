-- DuckDB dialect; tables are views named after the project's tables.
WITH w AS (
    SELECT CASE WHEN regexp_full_match(split_part(ts, '.', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S') END AS ts, job_id, custom_track, CAST(bid AS DOUBLE) AS bid, campaign_id, group_id, publisher_id
    FROM tracking WHERE job_id IS NOT NULL
), m AS (SELECT coalesce((SELECT max(updated_at AT TIME ZONE 'UTC') FROM hourly_facts), TIMESTAMP '1970-01-01 23:59:59') AS lo, (SELECT max(CASE WHEN regexp_full_match(split_part(ts, '.', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S') END) FROM tracking) AS hi),
ev AS (SELECT w.* FROM w, m WHERE w.ts > m.lo AND w.ts <= m.hi)
, c AS (SELECT CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, job_id, publisher_id, campaign_id, group_id, CASE WHEN count(bid) > 0 THEN sign(sum(bid)) * ((200 * abs(CAST(sum(bid) AS BIGINT)) + count(bid)) // (2 * count(bid))) / 100.0 END AS bid_set, sum(bid) AS spend_hour, count(*) AS click FROM ev WHERE custom_track = 'click' GROUP BY ALL), v AS (SELECT CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, job_id, publisher_id, campaign_id, group_id, count(*) AS conversion FROM ev WHERE custom_track = 'conversion' GROUP BY ALL),
q AS (SELECT CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, job_id, publisher_id, campaign_id, group_id, count(*) AS qualified FROM ev WHERE custom_track = 'qualified' GROUP BY ALL), u AS (SELECT CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, job_id, publisher_id, campaign_id, group_id, count(*) AS unqualified FROM ev WHERE custom_track = 'unqualified' GROUP BY ALL),
merged AS (
    SELECT date, hour, job_id, publisher_id, campaign_id, group_id, bid_set, spend_hour, click, conversion, qualified, unqualified
    FROM c FULL OUTER JOIN v USING (date, hour, job_id, publisher_id, campaign_id, group_id)
    FULL OUTER JOIN q USING (date, hour, job_id, publisher_id, campaign_id, group_id)
    FULL OUTER JOIN u USING (date, hour, job_id, publisher_id, campaign_id, group_id)
)
SELECT merged.*, j.company_id FROM merged LEFT JOIN job j ON j.id = merged.job_id
