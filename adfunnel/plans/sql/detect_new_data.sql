-- DuckDB dialect; tables are views named after the project's tables.
SELECT s AS source_mark, k AS sink_mark, coalesce(s > k, false) AS due FROM (SELECT (SELECT max(CASE WHEN regexp_full_match(split_part(ts, '.', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S') END) FROM tracking) AS s, coalesce((SELECT max(updated_at AT TIME ZONE 'UTC') FROM hourly_facts), TIMESTAMP '1970-01-01 23:59:59') AS k)
