-- Collections and redeliveries per month: fee, jobs and completed jobs.
WITH months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(m)),
types AS (SELECT * FROM (VALUES ('collection'), ('redelivery')) t(job_type)),
j AS (SELECT date_trunc('month', pickup_date) AS month, lower(trim(event_type)) AS job_type, sum(coalesce(fee, 0)) AS fee,
        count(*) AS jobs, count(*) FILTER (WHERE deal_stage IS NOT NULL AND lower(deal_stage) <> 'cancelled') AS completed
      FROM transport_jobs WHERE pickup_date IS NOT NULL GROUP BY ALL)
SELECT m.month, t.job_type, CAST(coalesce(fee, 0) AS DECIMAL(18,2)), coalesce(jobs, 0), coalesce(completed, 0)
FROM months m CROSS JOIN types t LEFT JOIN j ON j.month = m.month AND j.job_type = t.job_type
