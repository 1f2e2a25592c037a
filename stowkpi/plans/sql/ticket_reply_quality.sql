-- Resolved tickets of 2026-06-15 per responder: replied, note only, nothing, reply rate, quick closures.
WITH r AS (SELECT *, coalesce(responder, 'Unassigned') AS agent FROM tickets WHERE status IN (4, 5)
  AND updated_at >= TIMESTAMPTZ '2026-06-15 00:00:00+00' AND updated_at < TIMESTAMPTZ '2026-06-16 00:00:00+00'
  AND created_at >= TIMESTAMPTZ '2026-06-02 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-06-16 00:00:00+00'),
m AS (SELECT ticket_id, bool_or(incoming = false AND NOT private) AS replied, bool_or(private) AS noted FROM ticket_messages GROUP BY 1),
j AS (SELECT r.*, coalesce(m.replied, false) AS replied, coalesce(m.noted, false) AS noted FROM r LEFT JOIN m USING (ticket_id))
SELECT agent, count(*), count(*) FILTER (WHERE replied), count(*) FILTER (WHERE NOT replied AND noted),
  count(*) FILTER (WHERE NOT replied AND NOT noted), round(CAST(count(*) FILTER (WHERE replied) AS DECIMAL(38,6)) * 100 / count(*), 1),
  count(*) FILTER (WHERE updated_at < created_at + INTERVAL 30 MINUTE)
FROM j GROUP BY agent
