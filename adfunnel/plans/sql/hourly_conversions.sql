-- DuckDB dialect; tables are views named after the project's tables.
WITH w AS (
    SELECT CASE WHEN regexp_full_match(split_part(ts, '.', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S') END AS ts, job_id, custom_track, CAST(bid AS DOUBLE) AS bid, campaign_id, group_id, publisher_id
    FROM tracking WHERE job_id IS NOT NULL
), m AS (SELECT coalesce((SELECT max(updated_at AT TIME ZONE 'UTC') FROM hourly_facts), TIMESTAMP '1970-01-01 23:59:59') AS lo, (SELECT max(CASE WHEN regexp_full_match(split_part(ts, '.', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S') END) FROM tracking) AS hi),
ev AS (SELECT w.* FROM w, m WHERE w.ts > m.lo AND w.ts <= m.hi)
SELECT CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, job_id, publisher_id, campaign_id, group_id, count(*) AS conversion FROM ev WHERE custom_track = 'conversion' GROUP BY ALL
