-- Monthly invoiced, paid and transport fees net of VAT, with combined totals.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC) AS rn FROM invoices) WHERE rn = 1), months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(m)),
inv AS (SELECT date_trunc('month', invoice_date) AS month, sum(coalesce(total, 0)) AS revenue FROM cur GROUP BY 1),
pay AS (SELECT date_trunc('month', last_payment_date) AS month, sum(coalesce(total, 0)) AS paid FROM cur
        WHERE last_payment_date IS NOT NULL GROUP BY 1),
tj AS (SELECT date_trunc('month', pickup_date) AS month,
         sum(coalesce(fee, 0)) FILTER (WHERE lower(trim(event_type)) = 'collection') AS col,
         sum(coalesce(fee, 0)) FILTER (WHERE lower(trim(event_type)) = 'redelivery') AS red
       FROM transport_jobs WHERE pickup_date IS NOT NULL GROUP BY 1),
n AS (SELECT m.month,
  ((CAST(coalesce(revenue, 0) * 2000 AS HUGEINT) + 12) // 24) / 100 AS inv_n,
  ((CAST(coalesce(paid, 0) * 2000 AS HUGEINT) + 12) // 24) / 100 AS paid_n,
  ((CAST(coalesce(col, 0) * 2000 AS HUGEINT) + 12) // 24) / 100 AS col_n,
  ((CAST(coalesce(red, 0) * 2000 AS HUGEINT) + 12) // 24) / 100 AS red_n
  FROM months m LEFT JOIN inv ON inv.month = m.month LEFT JOIN pay ON pay.month = m.month LEFT JOIN tj ON tj.month = m.month)
SELECT month, CAST(inv_n AS DECIMAL(18,2)), CAST(paid_n AS DECIMAL(18,2)), CAST(col_n AS DECIMAL(18,2)), CAST(red_n AS DECIMAL(18,2)),
  CAST(col_n + red_n AS DECIMAL(18,2)), CAST(inv_n + col_n + red_n AS DECIMAL(18,2)), CAST(paid_n + col_n + red_n AS DECIMAL(18,2))
FROM n
