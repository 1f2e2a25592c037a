-- Protection add-on uptake of qualified deals beside its invoiced line revenue net of VAT.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC) AS rn FROM invoices) WHERE rn = 1), qual AS (SELECT * FROM deals WHERE lower(trim(coalesce(stage, ''))) NOT IN
  ('cancel', 'prospect', 'enquiry', 'estimate sent', 'quoted by sales')), months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 MONTH) t(m)),
d AS (SELECT date_trunc('month', CAST(created_at AS DATE)) AS month, count(*) AS deals,
        count(*) FILTER (WHERE took_addon) AS addon_deals FROM qual GROUP BY 1),
r AS (SELECT date_trunc('month', invoice_date) AS month, sum(li.item_total) AS rev FROM cur, unnest(line_items) AS u(li)
      WHERE li.name = 'Storage Protection' OR ((li.name IS NULL OR li.name = '') AND li.description = 'Storage Protection')
      GROUP BY 1)
SELECT m.month, coalesce(deals, 0), coalesce(addon_deals, 0),
  CASE WHEN coalesce(deals, 0) = 0 THEN NULL ELSE round(CAST(addon_deals AS DECIMAL(38,6)) * 100 / deals, 1) END,
  CAST(((CAST(coalesce(rev, 0) * 2000 AS HUGEINT) + 12) // 24) / 100 AS DECIMAL(18,2))
FROM months m LEFT JOIN d USING (month) LEFT JOIN r USING (month)
