-- Deals in store at each month end, per supplier and in all.
WITH q AS (SELECT * FROM (SELECT * FROM deals WHERE lower(trim(coalesce(stage, ''))) NOT IN ('cancel', 'prospect', 'enquiry', 'estimate sent', 'quoted by sales')) WHERE move_in IS NOT NULL AND (redelivery IS NOT NULL OR coalesce(lower(trim(stage)), '') <> 'moved out')),
s AS (SELECT coalesce(supplier, 'Unknown') AS supplier, move_in, redelivery, area, weekly_price FROM q
      UNION ALL SELECT 'All', move_in, redelivery, area, weekly_price FROM q),
months AS (SELECT CAST(unnest(range(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 MONTH)) AS DATE) AS month),
g AS (SELECT month, supplier FROM months, (SELECT DISTINCT supplier FROM s)),
r AS (SELECT g.month, g.supplier, count(s.move_in) AS deals, coalesce(sum(s.area) FILTER (WHERE s.area > 0), 0) AS area, coalesce(sum(s.weekly_price), 0) AS rent
      FROM g LEFT JOIN s ON s.supplier = g.supplier AND s.move_in <= last_day(g.month) AND (s.redelivery IS NULL OR s.redelivery > last_day(g.month)) GROUP BY ALL)
SELECT *, area - lag(area) OVER (PARTITION BY supplier ORDER BY month) FROM r
