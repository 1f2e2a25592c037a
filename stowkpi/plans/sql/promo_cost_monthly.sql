-- Discount given on promotional invoices per month.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC) AS rn FROM invoices) WHERE rn = 1),
promo AS (SELECT * FROM cur WHERE promotion),
cost AS (SELECT invoice_id, sum(CASE WHEN li.rate IS NOT NULL AND li.list_rate IS NOT NULL AND li.list_rate > li.rate
           THEN (li.list_rate - li.rate) * CASE WHEN li.quantity IS NULL OR li.quantity = 0 THEN 1 ELSE li.quantity END
           ELSE 0 END) AS c FROM promo, unnest(line_items) AS u(li) GROUP BY 1)
SELECT date_trunc('month', invoice_date) AS month, count(*), CAST(round(coalesce(sum(c), 0), 2) AS DECIMAL(18,2))
FROM promo LEFT JOIN cost USING (invoice_id) WHERE invoice_date IS NOT NULL GROUP BY 1
