-- Outbound calls attributed to the newest earlier lead of the same agent and phone; dials per lead.
WITH leads_s AS (SELECT lead_id, owner, created_at, nullif(regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g'), '') AS pk
  FROM leads WHERE pipeline = 'Storage Sales' AND created_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00'
  AND created_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'),
src AS (SELECT * FROM contact_tasks WHERE channel = 'voice' AND task_type IN ('Outbound', 'Manual')
  AND ts < TIMESTAMPTZ '2026-06-22 00:00:00+00'), names AS (SELECT DISTINCT worker AS raw FROM src WHERE worker IS NOT NULL),
mapped AS (SELECT raw, arg_min(agent, position) AS agent, arg_min(team, position) AS team FROM names n JOIN roster r
           ON (r.match = 'exact' AND n.raw = r.raw_name) OR (r.match = 'prefix' AND starts_with(n.raw, r.raw_name)) GROUP BY raw),
calls AS (SELECT DISTINCT m.agent, nullif(regexp_replace(coalesce(to_number, ''), '[^0-9]', '', 'g'), '') AS pk, ts
  FROM src JOIN mapped m ON m.raw = src.worker),
att AS (SELECT c.ts, arg_max(l.lead_id, (l.created_at, l.lead_id)) AS lead_id FROM calls c JOIN leads_s l
  ON l.owner = c.agent AND l.pk = c.pk AND l.created_at <= c.ts GROUP BY c.agent, c.pk, c.ts),
attributed AS (SELECT l.lead_id, l.owner, l.created_at, count(a.ts) AS dials, min(a.ts) AS first_dial_at
  FROM leads_s l LEFT JOIN att a USING (lead_id) GROUP BY ALL)
SELECT lead_id, owner, created_at, dials, first_dial_at FROM attributed
