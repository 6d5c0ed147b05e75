SELECT CAST(rank AS INTEGER) AS rank, job_id, conversion, clicks FROM (
    SELECT job_id, conversion, clicks, row_number() OVER (ORDER BY conversion DESC, job_id) AS rank
    FROM (SELECT job_id, sum(conversion) AS conversion, sum(clicks) AS clicks FROM hourly_facts GROUP BY job_id)
) WHERE rank <= 10
