-- Open tickets by theme and by partner.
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
m AS (SELECT ticket_id, arg_max(struct_pack(incoming := incoming, body := body_text, ts := ts), (ts, seq)) AS x
           FROM ticket_messages WHERE NOT private AND ts IS NOT NULL GROUP BY ticket_id),
j AS (SELECT ticket_id, arg_max(struct_pack(reason), (judged_at, judgement_id)) AS j FROM judgements GROUP BY ticket_id),
x AS (SELECT f.severity, CASE WHEN m.x IS NULL THEN substr(coalesce(description, ''), 1, 600) ELSE substr(coalesce(m.x.body, ''), 1, 600) END AS msg,
  lower(coalesce(subject, '') || ' ' || coalesce(j.j.reason, '') || ' ' || msg) AS th, lower(coalesce(subject, '') || ' ' || msg) AS pa
  FROM feed f LEFT JOIN m USING (ticket_id) LEFT JOIN j USING (ticket_id)),
r AS (SELECT 'theme' AS dimension, CASE WHEN regexp_matches(th, 'damaged|broken|missing') THEN 'harm' WHEN regexp_matches(th, 'complaint|legal|solicitor|chargeback') THEN 'dispute' WHEN regexp_matches(th, 'refund|cancel') THEN 'refund' WHEN regexp_matches(th, 'invoice|payment|direct debit') THEN 'billing' WHEN regexp_matches(th, 'access|lock') THEN 'access' WHEN regexp_matches(th, 'collection|redelivery|driver') THEN 'move' ELSE 'general' END AS value, severity FROM x
      UNION ALL SELECT 'partner', CASE WHEN contains(pa, 'boxwise') THEN 'Boxwise' WHEN contains(pa, 'spacely') THEN 'Spacely' WHEN contains(pa, 'moovr') THEN 'Moovr' WHEN contains(pa, 'stowaway hub') THEN 'Stowaway Hub' WHEN contains(pa, 'cratefleet') THEN 'Cratefleet' WHEN contains(pa, 'lofter') THEN 'Lofter' ELSE 'direct' END, severity FROM x)
SELECT dimension, value, count(*), CAST(round(CAST(count(*) AS DECIMAL(38,6)) * 100 / (SELECT count(*) FROM x)) AS INT),
  count(*) FILTER (WHERE severity = 'red'), count(*) FILTER (WHERE severity = 'amber'), count(*) FILTER (WHERE severity = 'green')
FROM r GROUP BY ALL
