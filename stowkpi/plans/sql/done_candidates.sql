-- Open tickets whose subject says the matter is finished, first 40 by queue.
WITH m AS (SELECT ticket_id, arg_max(struct_pack(body := body_text), (ts, seq)) AS x
           FROM ticket_messages WHERE NOT private AND ts IS NOT NULL GROUP BY ticket_id),
c AS (SELECT t.ticket_id, queue, subject,
        substr(regexp_replace(substr(CASE WHEN m.x IS NULL THEN coalesce(description, '') ELSE coalesce(m.x.body, '') END, 1, 600), '\s+', ' ', 'g'), 1, 240) AS last
      FROM tickets t LEFT JOIN m USING (ticket_id)
      WHERE status IN (2, 3, 10, 11) AND len(list_filter(['cancel', 'confirm', 'closed', 'close ', 'thank', 'received', 'noted',
            'no longer', 'resolved', 'sorted'], lambda k: contains(lower(coalesce(subject, '')), k))) > 0)
SELECT ticket_id, queue, subject, last FROM c ORDER BY queue NULLS LAST, ticket_id LIMIT 40
