-- Readable thread of each ticket: description and public messages, cut to fixed limits.
WITH parts AS (
  SELECT ticket_id, 0 AS kind, NULL::TIMESTAMPTZ AS ts, -1 AS seq, 'customer' AS dir, description AS txt FROM tickets
  WHERE description IS NOT NULL AND description <> ''
  UNION ALL SELECT ticket_id, 1, ts, seq, CASE WHEN incoming THEN 'customer' ELSE 'us' END, body_text FROM ticket_messages
  WHERE NOT private AND body_text IS NOT NULL AND body_text <> ''),
ordered AS (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY kind, ts NULLS LAST, seq) AS pos,
  count(*) OVER (PARTITION BY ticket_id) AS n FROM parts),
kept AS (SELECT * FROM ordered WHERE pos > n - 25),
thread AS (SELECT ticket_id, substr(string_agg('[' || dir || '] ' || substr(txt, 1, 1500), chr(10) || '---' || chr(10) ORDER BY pos), 1, 6000) AS thread,
  arg_max(dir, pos) AS last_dir, arg_max_null(CASE WHEN kind = 1 THEN ts END, pos) AS last_ts FROM kept GROUP BY ticket_id),
threads AS (SELECT t.ticket_id, coalesce(h.thread, '') AS thread, coalesce(h.last_dir, 'customer') AS last_dir, h.last_ts
  FROM tickets t LEFT JOIN thread h USING (ticket_id))
SELECT ticket_id, thread, last_dir, last_ts FROM threads
