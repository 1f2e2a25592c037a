-- Leads per month and source with the bookings that came from them.
WITH l AS (SELECT lead_id, source, created_at, CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10 THEN right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) END AS k FROM leads),
u AS (SELECT k, created_at, min(lead_id) AS lead_id, arg_min(source, lead_id) AS source FROM l WHERE k IS NOT NULL AND created_at IS NOT NULL GROUP BY k, created_at),
b AS (SELECT created_at AS booked_at, CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10 THEN right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) END AS k FROM (SELECT * FROM deals WHERE lower(trim(coalesce(stage, ''))) NOT IN ('cancel', 'prospect', 'enquiry', 'estimate sent', 'quoted by sales'))),
p AS (SELECT u.*, b.booked_at FROM b ASOF JOIN u ON b.k = u.k AND b.booked_at >= u.created_at),
w AS (SELECT date_trunc('month', created_at) AS month, source, lead_id, count(*) AS n, min(epoch_us(booked_at) - epoch_us(created_at)) AS wait FROM p GROUP BY ALL),
g AS (SELECT month, source, count(*) AS converted, sum(n) AS bookings, sum(wait) AS wait FROM w GROUP BY ALL),
a AS (SELECT date_trunc('month', created_at) AS month, source, count(*) AS leads FROM leads GROUP BY ALL)
SELECT CAST(a.month AS DATE), a.source, leads, coalesce(converted, 0), round(CAST(coalesce(converted, 0) AS DECIMAL(38,6)) * 100 / leads, 1),
  CAST(coalesce(bookings, 0) AS BIGINT), round(wait / (converted * 86400000000.0), 2)
FROM a LEFT JOIN g ON a.month IS NOT DISTINCT FROM g.month AND a.source IS NOT DISTINCT FROM g.source
