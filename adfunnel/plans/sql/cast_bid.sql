-- DuckDB dialect; tables are views named after the project's tables.
SELECT create_time, CAST(bid AS DOUBLE) AS bid FROM tracking
