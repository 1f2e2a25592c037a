-- Helpdesk KPIs for 2026-06-15, overall, per queue and per responder.
WITH t AS (SELECT *, coalesce(responder, 'Unassigned') AS who FROM tickets),
flag AS (SELECT *,
  created_at >= TIMESTAMPTZ '2026-06-15 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-06-16 00:00:00+00' AS is_created,
  status IN (4, 5) AND updated_at >= TIMESTAMPTZ '2026-06-15 00:00:00+00' AND updated_at < TIMESTAMPTZ '2026-06-16 00:00:00+00'
    AND created_at >= TIMESTAMPTZ '2026-06-02 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-06-16 00:00:00+00' AS is_resolved,
  status IN (2, 3, 10, 11) AND created_at < TIMESTAMPTZ '2026-06-16 00:00:00+00' AS is_backlog,
  (epoch_us(coalesce(resolved_at, updated_at)) - epoch_us(created_at)) / 3600000000.0 AS rh FROM t),
r AS (SELECT 'all' AS dimension, 'all' AS name, * FROM flag UNION ALL SELECT 'queue', queue, * FROM flag WHERE queue IS NOT NULL
      UNION ALL SELECT 'agent', who, * FROM flag),
g AS (SELECT dimension, name, count(*) FILTER (WHERE is_created) AS created, count(*) FILTER (WHERE is_resolved) AS resolved,
  count(*) FILTER (WHERE is_backlog) AS backlog,
  round(CAST(count(*) FILTER (WHERE is_created AND fr_escalated = false) AS DECIMAL(38,6)) * 100
        / nullif(count(*) FILTER (WHERE is_created AND fr_escalated IS NOT NULL), 0), 1) AS frt,
  round(CAST(count(*) FILTER (WHERE is_resolved AND escalated = false) AS DECIMAL(38,6)) * 100
        / nullif(count(*) FILTER (WHERE is_resolved AND escalated IS NOT NULL), 0), 1) AS res,
  round(CAST(avg(rh) FILTER (WHERE is_resolved) AS DECIMAL(38,6)), 2) AS mean_h,
  list_sort(list(rh) FILTER (WHERE is_resolved AND rh IS NOT NULL)) AS hs
  FROM r GROUP BY dimension, name)
SELECT dimension, name, created, resolved, backlog, frt, res, mean_h,
  CASE WHEN len(hs) = 0 THEN NULL ELSE hs[least(CAST(floor(0.9 * len(hs)) AS BIGINT), len(hs) - 1) + 1] END
FROM g WHERE created + resolved + backlog > 0
