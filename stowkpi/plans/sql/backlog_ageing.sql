-- Open tickets per severity and overall by waiting band.
WITH open_t AS (SELECT * FROM tickets WHERE status IN (2, 3, 10, 11)),
scored AS (SELECT *,
  (CASE WHEN due_by < TIMESTAMPTZ '2026-07-01 00:00:00+00' THEN 3 WHEN due_by <= TIMESTAMPTZ '2026-07-01 00:00:00+00' + INTERVAL 4 HOUR THEN 2 ELSE 0 END)
  + (CASE WHEN fr_due_by < TIMESTAMPTZ '2026-07-01 00:00:00+00' THEN 2 ELSE 0 END)
  + (CASE WHEN priority = 4 THEN 3 WHEN priority = 3 THEN 2 ELSE 0 END)
  + (CASE WHEN round(CAST((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(created_at)) AS DECIMAL(38,6)) / 3600000000, 1) > 72 THEN 1 ELSE 0 END)
  + (CASE WHEN round(CAST((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(updated_at)) AS DECIMAL(38,6)) / 3600000000, 1) > 48 THEN 1 ELSE 0 END)
  + (CASE WHEN len(list_filter(['complaint', 'refund', 'cancel', 'legal', 'solicitor', 'ombudsman', 'chargeback', 'dispute', 'urgent', 'asap', 'today', 'tomorrow', 'missing', 'lost', 'stolen', 'damage', 'damaged', 'not happy', 'furious', 'angry'], lambda k: contains(lower(coalesce(subject, '')), k))) > 0 THEN 2 ELSE 0 END)
  + (CASE WHEN queue = 'Complaints' THEN 1 ELSE 0 END) AS score,
  list_filter(['complaint', 'refund', 'cancel', 'legal', 'solicitor', 'ombudsman', 'chargeback', 'dispute', 'urgent', 'asap', 'today', 'tomorrow', 'missing', 'lost', 'stolen', 'damage', 'damaged', 'not happy', 'furious', 'angry'], lambda k: contains(lower(coalesce(subject, '')), k))[1:3] AS keywords
  FROM open_t),
sev AS (SELECT *, CASE WHEN score >= 4 THEN 'red' WHEN score >= 2 THEN 'amber' ELSE 'green' END AS severity FROM scored),
feed AS (SELECT *, coalesce(responder, 'Unassigned') AS owner,
  (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(created_at)) / 3600000000.0 AS wait_h FROM sev),
s AS (SELECT * FROM (VALUES ('red'), ('amber'), ('green'), ('all')) x(severity)),
r AS (SELECT severity, wait_h FROM feed UNION ALL SELECT 'all', wait_h FROM feed)
SELECT s.severity, count(wait_h) FILTER (WHERE wait_h < 24), count(wait_h) FILTER (WHERE wait_h >= 24 AND wait_h < 72),
  count(wait_h) FILTER (WHERE wait_h >= 72 AND wait_h < 168), count(wait_h) FILTER (WHERE wait_h >= 168), count(wait_h),
  CAST(floor(max(wait_h) / 24) AS INT)
FROM s LEFT JOIN r USING (severity) GROUP BY s.severity
