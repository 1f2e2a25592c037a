-- Fee line items per invoice month and fee type.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC) AS rn FROM invoices) WHERE rn = 1),
fees AS (SELECT * FROM (VALUES ('collection fee', 'collection'), ('redelivery fee', 'redelivery'),
                               ('late fee', 'late payment'), ('packing', 'packing')) f(fee, phrase)),
scoped AS (SELECT * FROM cur WHERE invoice_date >= DATE '2025-01-01' AND invoice_date < DATE '2026-07-01'),
months AS (SELECT DISTINCT date_trunc('month', invoice_date) AS month FROM scoped),
lines AS (SELECT date_trunc('month', invoice_date) AS month, lower(coalesce(li.name, '') || ' ' || coalesce(li.description, '')) AS txt,
            li.item_total FROM scoped, unnest(line_items) AS u(li)),
hits AS (SELECT month, fee, count(*) AS n, sum(item_total) AS amount FROM lines JOIN fees ON contains(txt, phrase) GROUP BY ALL)
SELECT m.month, f.fee, coalesce(n, 0), CAST(coalesce(amount, 0) AS DECIMAL(18,2))
FROM months m CROSS JOIN fees f LEFT JOIN hits h ON h.month = m.month AND h.fee = f.fee
