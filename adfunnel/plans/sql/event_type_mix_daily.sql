-- DuckDB dialect; tables are views named after the project's tables.
SELECT event_date, custom_track, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share
FROM (SELECT CAST(CASE WHEN regexp_full_match(split_part(ts, '.', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S') END AS DATE) AS event_date, custom_track FROM tracking) WHERE event_date IS NOT NULL
GROUP BY event_date, custom_track
