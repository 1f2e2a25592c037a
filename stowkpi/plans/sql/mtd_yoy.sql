-- Month-to-date invoiced, paid and customers to 2026-06-20 against last year, with a forecast
-- (20 days elapsed of 30, so the forecast is the actual times 1.5).
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC) AS rn FROM invoices) WHERE rn = 1),
v AS (SELECT
  sum(CASE WHEN invoice_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-20' THEN coalesce(total, 0) ELSE 0 END) AS inv_a,
  sum(CASE WHEN invoice_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-20' THEN coalesce(total, 0) ELSE 0 END) AS inv_p,
  sum(CASE WHEN invoice_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' THEN coalesce(total, 0) ELSE 0 END) AS inv_f,
  sum(CASE WHEN last_payment_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-20' THEN coalesce(total, 0) ELSE 0 END) AS pay_a,
  sum(CASE WHEN last_payment_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-20' THEN coalesce(total, 0) ELSE 0 END) AS pay_p,
  sum(CASE WHEN last_payment_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' THEN coalesce(total, 0) ELSE 0 END) AS pay_f,
  count(DISTINCT CASE WHEN invoice_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-20' AND customer_id <> '' THEN customer_id END) AS c_a,
  count(DISTINCT CASE WHEN invoice_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-20' AND customer_id <> '' THEN customer_id END) AS c_p,
  count(DISTINCT CASE WHEN invoice_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' AND customer_id <> '' THEN customer_id END) AS c_f
  FROM cur),
m AS (SELECT 'invoiced' AS measure, CAST(inv_a AS DOUBLE) AS a, CAST(inv_p AS DOUBLE) AS p, CAST(inv_f AS DOUBLE) AS f,
        CAST(round(CAST(inv_a AS DECIMAL(38,2)) * 1.5, 2) AS DOUBLE) AS fc FROM v
      UNION ALL SELECT 'paid', pay_a, pay_p, pay_f, CAST(round(CAST(pay_a AS DECIMAL(38,2)) * 1.5, 2) AS DOUBLE) FROM v
      UNION ALL SELECT 'customers', c_a, c_p, c_f, CAST(round(CAST(c_a AS DECIMAL(38,2)) * 1.5) AS DOUBLE) FROM v)
SELECT measure, a, p, f,
  CASE WHEN p = 0 THEN NULL ELSE round(CAST((a - p) * 100 / abs(p) AS DECIMAL(38,6)), 1) END, fc,
  CASE WHEN f = 0 THEN NULL ELSE round(CAST((fc - f) * 100 / abs(f) AS DECIMAL(38,6)), 1) END
FROM m
