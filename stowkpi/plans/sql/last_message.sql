-- Latest public message of each ticket, or its description.
WITH m AS (SELECT ticket_id, arg_max(struct_pack(incoming := incoming, body := body_text, ts := ts), (ts, seq)) AS x
           FROM ticket_messages WHERE NOT private AND ts IS NOT NULL GROUP BY ticket_id)
SELECT t.ticket_id,
  CASE WHEN m.x IS NULL THEN 'customer' WHEN m.x.incoming THEN 'customer' ELSE 'us' END,
  CASE WHEN m.x IS NULL THEN substr(coalesce(description, ''), 1, 600) ELSE substr(coalesce(m.x.body, ''), 1, 600) END,
  m.x.ts
FROM tickets t LEFT JOIN m USING (ticket_id)
