-- DuckDB dialect; tables are views named after the project's tables.
SELECT create_time, ts, split_part(ts, '.', 1) AS ts_cut FROM tracking
