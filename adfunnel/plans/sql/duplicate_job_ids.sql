-- DuckDB dialect; tables are views named after the project's tables.
SELECT id, count(*) AS rows, count(DISTINCT company_id) AS companies, bool_or(company_id IS NULL) AS has_null_company FROM job GROUP BY id HAVING count(*) > 1
