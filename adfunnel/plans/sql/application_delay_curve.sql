-- DuckDB dialect; tables are views named after the project's tables.
WITH valid AS (
    SELECT DISTINCT ON (create_time) create_time, uid, job_id, custom_track, publisher_id,
           CASE WHEN regexp_full_match(split_part(ts, '.', 1), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(split_part(ts, '.', 1), '%Y-%m-%d %H:%M:%S') END AS t
    FROM visitor_events
    WHERE uid <> '' AND job_id IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified') AND t IS NOT NULL
),
firsts AS (
    SELECT uid, min({'t': t, 'id': create_time}) AS at,
           arg_min({'p': publisher_id}, {'t': t, 'id': create_time}).p AS publisher_id
    FROM valid WHERE custom_track = 'click' GROUP BY uid
),
waits AS (
    SELECT f.publisher_id, f.uid, min(v.t) AS answered,
           CAST(floor(epoch(coalesce(min(v.t), (SELECT max(t) FROM valid)) - any_value(f.at.t)) / 60) AS BIGINT) AS minutes
    FROM firsts f LEFT JOIN valid v ON v.uid = f.uid AND v.custom_track IN ('qualified', 'unqualified') AND {'t': v.t, 'id': v.create_time} > f.at
    GROUP BY f.publisher_id, f.uid
),
steps AS (
    SELECT publisher_id, minutes, count(answered) AS applied, sum(count(*)) OVER (PARTITION BY publisher_id ORDER BY minutes DESC) AS at_risk
    FROM waits GROUP BY publisher_id, minutes
)
SELECT publisher_id, minutes, applied, CAST(at_risk AS BIGINT) AS at_risk,
       1 - product(1 - applied / at_risk) OVER (PARTITION BY publisher_id ORDER BY minutes) AS applied_share
FROM steps WHERE applied > 0
