-- DuckDB dialect; tables are views named after the project's tables.
SELECT job_id, dates, hours, updated_at, strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS updated_at_text, strftime(dates, '%Y-%m-%d') || ' ' || lpad(CAST(hours AS VARCHAR), 2, '0') || ':00:00' AS hour_start_text FROM hourly_facts
