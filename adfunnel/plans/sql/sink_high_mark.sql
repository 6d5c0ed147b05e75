-- DuckDB dialect; tables are views named after the project's tables.
SELECT coalesce((SELECT max(updated_at AT TIME ZONE 'UTC') FROM hourly_facts), TIMESTAMP '1970-01-01 23:59:59') AS sink_mark
