-- Keyword snippets grouped per call in start order, calls cut into batches of 200.
WITH c AS (SELECT call_id, any_value(call_status) AS status, any_value(call_duration_s) AS dur, any_value(agent) AS agent,
  any_value(team) AS team, any_value(call_started_at) AS s, bool_or(text IS NOT NULL AND text <> '') AS has_text,
  bool_or(contains(lower(coalesce(text, '')), 'voicemail') OR contains(lower(coalesce(text, '')), 'leave a message after the tone')
          OR contains(lower(coalesce(text, '')), 'transferring you now')) AS excluded
  FROM transcript_lines GROUP BY call_id),
el AS (SELECT call_id, coalesce(try_strptime(s, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(s, '%Y-%m-%d %H:%M:%S'),
  try_strptime(s, '%d/%m/%Y %H:%M')) AS started FROM c WHERE lower(status) = 'completed' AND dur >= 120 AND agent IS NOT NULL
  AND trim(agent) <> '' AND team IN ('Sales', 'Customer Care') AND has_text AND NOT excluded),
spoken AS (SELECT l.*, (CASE WHEN is_organiser THEN '[agent] ' ELSE '[customer] ' END) || text AS part
  FROM transcript_lines l WHERE call_id IN (SELECT call_id FROM el) AND text IS NOT NULL AND text <> ''),
ctx AS (SELECT *, lag(part) OVER (PARTITION BY call_id ORDER BY starts_at, line_no) AS prev,
  lead(part) OVER (PARTITION BY call_id ORDER BY starts_at, line_no) AS nxt FROM spoken),
hits AS (SELECT call_id, line_id, starts_at, concat_ws(chr(10), prev, part, nxt) AS snippet FROM ctx
  WHERE is_organiser AND (contains(lower(text), 'protection') OR contains(lower(text), 'insurance') OR contains(lower(text), 'contents cover'))),
per_call AS (SELECT call_id, list(snippet ORDER BY starts_at, line_id) AS snippets FROM hits GROUP BY call_id),
ranked AS (SELECT p.call_id, p.snippets, row_number() OVER (ORDER BY e.started NULLS LAST, p.call_id) - 1 AS k
  FROM per_call p JOIN el e USING (call_id))
SELECT call_id, CAST(k // 200 + 1 AS INT), snippets FROM ranked
