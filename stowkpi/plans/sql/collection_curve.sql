-- Cumulative share of each cohort month's invoicing collected by days-to-pay bucket.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC) AS rn FROM invoices) WHERE rn = 1),
cls AS (
  SELECT *,
    CASE WHEN lower(trim(status)) IN ('draft', 'open', 'void') THEN 'exclude'
         WHEN last_payment_date IS NULL THEN
           CASE WHEN coalesce(total, 0) = 0 AND coalesce(balance, 0) = 0 THEN 'promo'
                WHEN coalesce(total, 0) > 0 AND coalesce(balance, 0) = 0 THEN 'write_off'
                ELSE 'overdue' END
         WHEN coalesce(balance, 0) = 0 THEN 'paid'
         ELSE 'partial' END AS class
  FROM cur),
paid AS (
  SELECT *,
    CAST(CASE class WHEN 'paid' THEN coalesce(total, 0) WHEN 'partial' THEN coalesce(total, 0) - coalesce(balance, 0)
         ELSE 0 END AS DECIMAL(18,2)) AS amount_paid,
    CASE WHEN invoice_date IS NULL OR last_payment_date IS NULL THEN NULL
         ELSE greatest(0, last_payment_date - invoice_date) END AS days_to_pay
  FROM cls),
aged AS (
  SELECT *,
    CASE WHEN days_to_pay IS NULL OR days_to_pay = 0 THEN '<1'
         WHEN days_to_pay <= 5 THEN '1-5' WHEN days_to_pay <= 10 THEN '6-10' WHEN days_to_pay <= 15 THEN '11-15'
         WHEN days_to_pay <= 20 THEN '16-20' WHEN days_to_pay <= 25 THEN '21-25' WHEN days_to_pay <= 30 THEN '26-30'
         WHEN days_to_pay <= 35 THEN '31-35' WHEN days_to_pay <= 40 THEN '36-40' WHEN days_to_pay <= 45 THEN '41-45'
         WHEN days_to_pay <= 51 THEN '46-51' ELSE '>51' END AS bucket,
    CASE WHEN invoice_date IS NULL THEN 0 ELSE greatest(0, DATE '2026-06-30' - (invoice_date + 1)) END AS days_overdue,
    CASE WHEN invoice_date IS NULL THEN NULL
         ELSE 12 * (2026 - year(invoice_date)) + (6 - month(invoice_date)) END AS months_old
  FROM paid),
base AS (
  SELECT *, CASE WHEN months_old IS NULL THEN NULL WHEN months_old < 4 THEN 'active'
                 WHEN months_old < 6 THEN 'at_risk' ELSE 'bad_debt' END AS age_class
  FROM aged),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2026-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(m)),
buckets AS (SELECT * FROM (VALUES ('<1', 1), ('1-5', 2), ('6-10', 3), ('11-15', 4), ('16-20', 5), ('21-25', 6), ('26-30', 7), ('31-35', 8), ('36-40', 9), ('41-45', 10), ('46-51', 11), ('>51', 12)) b(bucket, bucket_no)),
cohort AS (SELECT date_trunc('month', invoice_date) AS month, * FROM base),
bases AS (SELECT month, sum(coalesce(total, 0)) AS base FROM cohort WHERE class <> 'exclude' GROUP BY month),
paid_b AS (SELECT month, bucket, sum(amount_paid) AS paid FROM cohort WHERE class IN ('paid', 'partial') GROUP BY ALL),
grid AS (
  SELECT m.month, b.bucket, b.bucket_no, coalesce(p.paid, 0) AS paid, coalesce(s.base, 0) AS base,
    sum(coalesce(p.paid, 0)) OVER (PARTITION BY m.month ORDER BY b.bucket_no) AS run,
    sum(coalesce(p.paid, 0)) OVER (PARTITION BY m.month) AS total_paid
  FROM months m CROSS JOIN buckets b
  LEFT JOIN paid_b p ON p.month = m.month AND p.bucket = b.bucket
  LEFT JOIN bases s ON s.month = m.month)
SELECT month, bucket, CAST(paid AS DECIMAL(18,2)) AS paid,
  CASE WHEN base = 0 THEN 0.0 ELSE round(CAST(run AS DECIMAL(38,6)) * 100 / base, 2) END AS cumulative_pct,
  CASE WHEN base = 0 THEN 0.0 ELSE round(100 - CAST(total_paid AS DECIMAL(38,6)) * 100 / base, 2) END AS uncollected_pct,
  month = DATE '2026-06-01' AS is_current
FROM grid
