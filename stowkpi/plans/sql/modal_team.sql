-- Each agent's team with most eligible calls, mapped to a report section.
WITH c AS (SELECT call_id, any_value(call_status) AS status, any_value(call_duration_s) AS dur, any_value(agent) AS agent,
  any_value(team) AS team, bool_or(text IS NOT NULL AND text <> '') AS has_text,
  bool_or(contains(lower(coalesce(text, '')), 'voicemail') OR contains(lower(coalesce(text, '')), 'leave a message after the tone')
          OR contains(lower(coalesce(text, '')), 'transferring you now')) AS excluded
  FROM transcript_lines GROUP BY call_id),
el AS (SELECT * FROM c WHERE lower(status) = 'completed' AND dur >= 120 AND agent IS NOT NULL AND trim(agent) <> ''
  AND team IN ('Sales', 'Customer Care') AND has_text AND NOT excluded),
n AS (SELECT agent, team, count(*) AS k FROM el GROUP BY ALL),
best AS (SELECT agent, arg_min(team, (-k, team)) AS team FROM n GROUP BY agent)
SELECT agent, team, CASE team WHEN 'Sales' THEN 'sales' WHEN 'Customer Care' THEN 'care' END FROM best
WHERE team IN ('Sales', 'Customer Care')
