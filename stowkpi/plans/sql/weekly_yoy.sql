-- Week 2026-06-22..28 against 2025-06-23..29.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC) AS rn FROM invoices) WHERE rn = 1),
inv AS (SELECT CASE WHEN invoice_date BETWEEN DATE '2026-06-22' AND DATE '2026-06-28' THEN 'c'
                    WHEN invoice_date BETWEEN DATE '2025-06-23' AND DATE '2025-06-29' THEN 'p' END AS p, *
        FROM cur),
ia AS (SELECT p, sum(coalesce(total, 0)) AS invoiced,
         sum(CASE WHEN last_payment_date IS NOT NULL THEN coalesce(total, 0) ELSE 0 END) AS paid,
         count(*) AS invoices, count(*) FILTER (WHERE promotion) AS promos FROM inv WHERE p IS NOT NULL GROUP BY p),
tj AS (SELECT CASE WHEN pickup_date BETWEEN DATE '2026-06-22' AND DATE '2026-06-28' THEN 'c'
                   WHEN pickup_date BETWEEN DATE '2025-06-23' AND DATE '2025-06-29' THEN 'p' END AS p,
         sum(coalesce(fee, 0)) AS fee FROM transport_jobs GROUP BY 1),
m AS (SELECT * FROM (VALUES ('invoiced'), ('paid'), ('transport_fee'), ('invoices'), ('promos')) x(measure)),
v AS (SELECT measure,
  CAST(CASE measure WHEN 'invoiced' THEN (SELECT invoiced FROM ia WHERE p = 'c') WHEN 'paid' THEN (SELECT paid FROM ia WHERE p = 'c')
    WHEN 'transport_fee' THEN (SELECT fee FROM tj WHERE p = 'c') WHEN 'invoices' THEN (SELECT invoices FROM ia WHERE p = 'c')
    ELSE (SELECT promos FROM ia WHERE p = 'c') END AS DOUBLE) AS cur,
  CAST(CASE measure WHEN 'invoiced' THEN (SELECT invoiced FROM ia WHERE p = 'p') WHEN 'paid' THEN (SELECT paid FROM ia WHERE p = 'p')
    WHEN 'transport_fee' THEN (SELECT fee FROM tj WHERE p = 'p') WHEN 'invoices' THEN (SELECT invoices FROM ia WHERE p = 'p')
    ELSE (SELECT promos FROM ia WHERE p = 'p') END AS DOUBLE) AS prior FROM m)
SELECT measure, coalesce(cur, 0), coalesce(prior, 0),
  CASE WHEN coalesce(prior, 0) = 0 THEN NULL ELSE round(CAST((coalesce(cur, 0) - prior) * 100 / abs(prior) AS DECIMAL(38,6)), 1) END
FROM v
