-- Working seconds of agents and inbound calls in every UTC hour.
WITH names AS (SELECT DISTINCT worker AS raw FROM telephony_events WHERE worker IS NOT NULL),
mapped AS (SELECT raw, arg_min(agent, position) AS agent FROM names n JOIN roster r
           ON (r.match = 'exact' AND n.raw = r.raw_name) OR (r.match = 'prefix' AND starts_with(n.raw, r.raw_name)) GROUP BY raw),
ev AS (SELECT DISTINCT ON (event_id) * FROM telephony_events WHERE event_type = 'worker.activity.update'),
p AS (SELECT agent, prev_activity, CAST(floor(epoch(ts)) AS BIGINT) AS b, CAST(floor(epoch(ts)) AS BIGINT) - prev_activity_s AS a
  FROM ev JOIN mapped ON raw = worker WHERE prev_activity_s > 0 AND prev_activity IN ('Available', 'Admin', 'Outbound', 'Ticketing', 'Live Chat')),
h AS (SELECT *, unnest(range(a // 3600, (b - 1) // 3600 + 1)) * 3600 AS slot FROM p),
w AS (SELECT slot, count(DISTINCT agent) AS agents, coalesce(sum(least(b, slot + 3600) - greatest(a, slot)) FILTER (WHERE prev_activity = 'Available'), 0) AS available_s,
  sum(least(b, slot + 3600) - greatest(a, slot)) AS working_s FROM h GROUP BY slot),
c AS (SELECT CAST(epoch(date_trunc('hour', ts)) AS BIGINT) AS slot, sum(coalesce(dialled, 0)) AS calls, sum(coalesce(answered, 0)) AS answered
  FROM contact_tasks WHERE channel = 'voice' AND task_type = 'Inbound' GROUP BY 1)
SELECT make_timestamptz(slot * 1000000), coalesce(agents, 0), coalesce(available_s, 0), coalesce(working_s, 0), coalesce(calls, 0), coalesce(answered, 0),
  CASE WHEN calls > 0 THEN round(CAST(answered AS DECIMAL(38,6)) * 100 / calls, 1) END
FROM w FULL JOIN c USING (slot)
