-- DuckDB dialect; tables are views named after the project's tables.
SELECT id AS job_id, company_id FROM job
