SELECT updated_at, fact_rows, clicks, conversion, first_hour, last_hour,
       lag(updated_at) OVER (ORDER BY updated_at) AS previous_mark
FROM (SELECT updated_at, count(*) AS fact_rows, sum(clicks) AS clicks, sum(conversion) AS conversion,
             min(CAST(dates AS TIMESTAMP) + hours * INTERVAL 1 HOUR) AS first_hour,
             max(CAST(dates AS TIMESTAMP) + hours * INTERVAL 1 HOUR) AS last_hour
      FROM hourly_facts WHERE updated_at IS NOT NULL GROUP BY updated_at)
