-- First-response figures of open tickets, overall and per owner.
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
e AS (SELECT owner, first_responded_at IS NOT NULL AS responded, coalesce(fr_escalated, false) AS breach,
        round(CAST((epoch_us(first_responded_at) - epoch_us(created_at)) AS DECIMAL(38,6)) / 3600000000, 2) AS frt FROM feed),
r AS (SELECT owner, responded, breach, frt FROM e WHERE owner <> 'Unassigned' UNION ALL SELECT 'all', responded, breach, frt FROM e),
ranked AS (SELECT *, row_number() OVER (PARTITION BY owner ORDER BY frt) - 1 AS rk, count(frt) OVER (PARTITION BY owner) AS n FROM r)
SELECT owner, count(*) FILTER (WHERE responded), count(*) FILTER (WHERE NOT responded), count(*) FILTER (WHERE breach),
  count(*) FILTER (WHERE frt <= 24), round(CAST(avg(frt) AS DECIMAL(38,6)), 1),
  max(CASE WHEN frt IS NOT NULL AND rk = n // 2 THEN frt END)
FROM ranked GROUP BY owner
