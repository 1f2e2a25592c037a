-- The monthly bookings table after the refresh: bookings, move-ins and add-ons per month to 2026-09.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC) AS rn FROM invoices) WHERE rn = 1), qual AS (SELECT * FROM deals WHERE lower(trim(coalesce(stage, ''))) NOT IN
  ('cancel', 'prospect', 'enquiry', 'estimate sent', 'quoted by sales')),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2025-01-01', DATE '2026-10-01', INTERVAL 1 MONTH) t(m)),
b AS (SELECT CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS month, count(*) AS n, sum(coalesce(trunc(area), 0)) AS a
      FROM qual WHERE CAST(created_at AS DATE) <= DATE '2026-06-30' GROUP BY 1),
e AS (SELECT CAST(date_trunc('month', move_in) AS DATE) AS month, count(*) AS n, sum(coalesce(trunc(area), 0)) AS a
      FROM qual WHERE move_in IS NOT NULL GROUP BY 1),
ad AS (SELECT CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS month, count(*) FILTER (WHERE took_addon) AS n FROM qual GROUP BY 1),
r AS (SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, sum(li.item_total) AS rev FROM cur, unnest(line_items) AS u(li)
      WHERE li.name = 'Storage Protection' OR ((li.name IS NULL OR li.name = '') AND li.description = 'Storage Protection') GROUP BY 1)
SELECT m.month, coalesce(b.n, 0), CAST(coalesce(b.a, 0) AS BIGINT), coalesce(e.n, 0), CAST(coalesce(e.a, 0) AS BIGINT),
  CASE WHEN m.month > DATE '2026-06-01' THEN 0 ELSE coalesce(ad.n, 0) END,
  CASE WHEN m.month > DATE '2026-06-01' THEN CAST(0 AS DECIMAL(18,2))
       ELSE CAST(((CAST(coalesce(r.rev, 0) * 2000 AS HUGEINT) + 12) // 24) / 100 AS DECIMAL(18,2)) END
FROM months m LEFT JOIN b USING (month) LEFT JOIN e USING (month) LEFT JOIN ad USING (month) LEFT JOIN r USING (month)
