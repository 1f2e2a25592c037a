-- Per day and agent: conversations opened, messages sent, replied and reply rate.
WITH src AS (SELECT author AS worker FROM chat_messages), names AS (SELECT DISTINCT worker AS raw FROM src WHERE worker IS NOT NULL),
mapped AS (SELECT raw, arg_min(agent, position) AS agent, arg_min(team, position) AS team FROM names n JOIN roster r
           ON (r.match = 'exact' AND n.raw = r.raw_name) OR (r.match = 'prefix' AND starts_with(n.raw, r.raw_name)) GROUP BY raw),
msg AS (SELECT c.*, m.agent FROM chat_messages c LEFT JOIN mapped m ON m.raw = c.author),
opened AS (SELECT CAST(ts AS DATE) AS day, agent, conversation_id, idx FROM msg WHERE idx = 0 AND agent IS NOT NULL AND ts IS NOT NULL),
replied AS (SELECT DISTINCT o.conversation_id FROM opened o JOIN msg x ON x.conversation_id = o.conversation_id
            AND x.idx > o.idx AND x.ts IS NOT NULL AND x.author IS NOT NULL AND x.agent IS NULL),
o AS (SELECT day, agent, count(DISTINCT conversation_id) AS opened,
        count(DISTINCT conversation_id) FILTER (WHERE conversation_id IN (SELECT conversation_id FROM replied)) AS replied
      FROM opened GROUP BY ALL),
s AS (SELECT CAST(ts AS DATE) AS day, agent, count(*) AS sent FROM msg WHERE agent IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT o.day, o.agent, opened, coalesce(sent, 0), replied, round(CAST(replied AS DECIMAL(38,6)) * 100 / opened, 1)
FROM o LEFT JOIN s USING (day, agent)
