-- DuckDB dialect; tables are views named after the project's tables.
SELECT job_id, avg(bid) AS mean_bid, CASE WHEN count(bid) > 0 THEN sign(sum(bid)) * ((200 * abs(CAST(sum(bid) AS BIGINT)) + count(bid)) // (2 * count(bid))) / 100.0 END AS bid_set
FROM (SELECT CASE WHEN regexp_full_match(split_part(ts, '.', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S') END AS ts, job_id, custom_track, bid FROM tracking)
WHERE ts IS NOT NULL AND job_id IS NOT NULL AND custom_track = 'click' AND bid IS NOT NULL
GROUP BY job_id
