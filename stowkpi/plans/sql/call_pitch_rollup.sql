-- Per eligible call: keyword lines, pitch lines (every hit) and whether any was a pitch.
WITH c AS (SELECT call_id, any_value(call_status) AS status, any_value(call_duration_s) AS dur, any_value(agent) AS agent,
  any_value(team) AS team, any_value(call_started_at) AS s, bool_or(text IS NOT NULL AND text <> '') AS has_text,
  bool_or(contains(lower(coalesce(text, '')), 'voicemail') OR contains(lower(coalesce(text, '')), 'leave a message after the tone')
          OR contains(lower(coalesce(text, '')), 'transferring you now')) AS excluded
  FROM transcript_lines GROUP BY call_id),
el AS (SELECT call_id, agent, team, CAST(date_trunc('week', CAST(coalesce(try_strptime(s, '%Y-%m-%dT%H:%M:%SZ'),
  try_strptime(s, '%Y-%m-%d %H:%M:%S'), try_strptime(s, '%d/%m/%Y %H:%M')) AS DATE)) AS DATE) AS week
  FROM c WHERE lower(status) = 'completed' AND dur >= 120 AND agent IS NOT NULL AND trim(agent) <> ''
  AND team IN ('Sales', 'Customer Care') AND has_text AND NOT excluded),
hits AS (SELECT call_id, count(*) AS n FROM transcript_lines WHERE call_id IN (SELECT call_id FROM el) AND is_organiser
  AND text IS NOT NULL AND text <> '' AND (contains(lower(text), 'protection') OR contains(lower(text), 'insurance')
  OR contains(lower(text), 'contents cover')) GROUP BY call_id),
roll AS (SELECT el.call_id, agent, week, coalesce(n, 0) AS candidates, coalesce(n, 0) AS positives, coalesce(n, 0) > 0 AS pitched
  FROM el LEFT JOIN hits USING (call_id))
SELECT call_id, agent, week, candidates, positives, pitched FROM roll
