SELECT dates, CAST(rank AS INTEGER) AS rank, publisher_id, spend FROM (
    SELECT dates, publisher_id, spend,
           row_number() OVER (PARTITION BY dates ORDER BY spend DESC, publisher_id) AS rank
    FROM (SELECT dates, publisher_id, sum(spend_hour) AS spend FROM hourly_facts
          WHERE publisher_id IS NOT NULL GROUP BY dates, publisher_id)
    WHERE spend IS NOT NULL
) WHERE rank <= 5
