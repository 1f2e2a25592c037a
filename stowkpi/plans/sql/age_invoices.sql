-- Days to pay, bucket, days overdue and age class of each current invoice, as of 2026-06-30.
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
  FROM aged)
SELECT invoice_id, days_to_pay, bucket, days_overdue, months_old, age_class FROM base
