-- DuckDB dialect; tables are views named after the project's tables.
SELECT create_time, event_time, CAST(event_time AS DATE) AS event_date, CAST(hour(event_time) AS INTEGER) AS event_hour FROM (SELECT create_time, CASE WHEN regexp_full_match(split_part(ts, '.', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S') END AS event_time FROM tracking) WHERE event_time IS NOT NULL
