-- Periods of each caller in each pipeline.
WITH l AS (SELECT CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10 THEN right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) END AS k, created_at AS t, arg_max(pipeline, lead_id) AS p FROM leads WHERE pipeline IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, lag(p) OVER (PARTITION BY k ORDER BY t) IS DISTINCT FROM p AS fresh FROM l WHERE k IS NOT NULL),
n AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY k ORDER BY t) AS run FROM c),
r AS (SELECT k, run, any_value(p) AS p, min(t) AS t, count(*) AS leads FROM n GROUP BY k, run)
SELECT k, p, t, lead(t) OVER (PARTITION BY k ORDER BY t) AS until, until IS NULL, leads FROM r
