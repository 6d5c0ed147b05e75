-- DuckDB dialect; tables are views named after the project's tables.
SELECT CAST(ts AS DATE) AS event_date, publisher_id, CAST(count(DISTINCT job_id) AS DOUBLE) AS jobs FROM (SELECT * FROM (SELECT create_time, CASE WHEN regexp_full_match(split_part(ts, '.', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S') END AS ts, job_id, custom_track, bid, publisher_id, campaign_id, group_id, uid FROM tracking) WHERE ts IS NOT NULL AND job_id IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')) GROUP BY 1, 2
