-- DuckDB dialect; tables are views named after the project's tables.
SELECT DISTINCT ON (create_time) * FROM tracking
