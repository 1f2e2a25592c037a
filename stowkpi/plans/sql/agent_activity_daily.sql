-- Daily seconds per presence state with first login and last logout in London time.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM telephony_events WHERE event_type = 'worker.activity.update'),
src AS (SELECT * FROM ev), names AS (SELECT DISTINCT worker AS raw FROM src WHERE worker IS NOT NULL),
mapped AS (SELECT raw, arg_min(agent, position) AS agent, arg_min(team, position) AS team FROM names n JOIN roster r
           ON (r.match = 'exact' AND n.raw = r.raw_name) OR (r.match = 'prefix' AND starts_with(n.raw, r.raw_name)) GROUP BY raw),
e AS (SELECT CAST(ts AS DATE) AS day, m.agent, ts, activity, prev_activity, prev_activity_s FROM ev JOIN mapped m ON m.raw = ev.worker)
SELECT day, agent,
  coalesce(sum(prev_activity_s) FILTER (WHERE prev_activity = 'Available'), 0),
  coalesce(sum(prev_activity_s) FILTER (WHERE prev_activity = 'Admin'), 0),
  coalesce(sum(prev_activity_s) FILTER (WHERE prev_activity = 'Offline'), 0),
  coalesce(sum(prev_activity_s) FILTER (WHERE prev_activity = 'Break'), 0),
  coalesce(sum(prev_activity_s) FILTER (WHERE prev_activity = 'Lunch'), 0),
  coalesce(sum(prev_activity_s) FILTER (WHERE prev_activity = 'Outbound'), 0),
  coalesce(sum(prev_activity_s) FILTER (WHERE prev_activity = 'Ticketing'), 0),
  coalesce(sum(prev_activity_s) FILTER (WHERE prev_activity = 'Live Chat'), 0),
  coalesce(sum(prev_activity_s) FILTER (WHERE prev_activity = 'Personal'), 0),
  coalesce(sum(prev_activity_s) FILTER (WHERE prev_activity = 'System Issue'), 0),
  strftime(timezone('Europe/London', min(ts) FILTER (WHERE activity IN ('Available', 'Admin'))), '%H:%M'),
  strftime(timezone('Europe/London', max(ts) FILTER (WHERE activity = 'Offline')), '%H:%M')
FROM e GROUP BY day, agent
