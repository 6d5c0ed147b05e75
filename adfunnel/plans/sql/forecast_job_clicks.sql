-- DuckDB dialect; tables are views named after the project's tables.
-- Every click counts half as much after 14 days.
WITH last AS (
    SELECT CAST(make_timestamp(max(CAST('0x' || substr(create_time, 16, 3) || substr(create_time, 10, 4) || substr(create_time, 1, 8) AS BIGINT) - 122192928000000000) // 10) AS DATE) - 1 AS day
    FROM tracking
),
clicks AS (
    SELECT DISTINCT ON (create_time) create_time, job_id,
           CASE WHEN regexp_full_match(split_part(ts, '.', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S') END AS t
    FROM tracking WHERE job_id IS NOT NULL AND custom_track = 'click' AND t IS NOT NULL
),
aged AS (SELECT job_id, last.day - CAST(t AS DATE) AS age FROM clicks, last WHERE CAST(t AS DATE) <= last.day),
jobs AS (
    SELECT job_id, count(*) FILTER (age < 7) AS clicks, count(*) FILTER (age BETWEEN 7 AND 13) AS clicks_before,
           coalesce(sum(pow(0.5, (age - 7) / 14)) FILTER (age >= 7), 0) AS weight_before, sum(pow(0.5, age / 14)) AS weight
    FROM aged GROUP BY job_id
)
SELECT job_id, clicks, clicks_before,
       coalesce(weight_before * sum(clicks_before) OVER () / nullif(sum(weight_before) OVER (), 0), 0) AS backtest,
       weight * sum(clicks) OVER () / sum(weight) OVER () AS forecast
FROM jobs
