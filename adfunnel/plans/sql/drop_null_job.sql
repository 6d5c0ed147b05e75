-- DuckDB dialect; tables are views named after the project's tables.
SELECT * FROM tracking WHERE job_id IS NOT NULL
