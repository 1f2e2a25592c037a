-- Call start parsed from three text formats, with London wall time and Monday week.
WITH c AS (SELECT call_id, any_value(call_started_at) AS s FROM transcript_lines GROUP BY call_id),
p AS (SELECT call_id, coalesce(try_strptime(s, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(s, '%Y-%m-%d %H:%M:%S'),
                               try_strptime(s, '%d/%m/%Y %H:%M')) AS t FROM c)
SELECT call_id, t, CAST(timezone('Europe/London', timezone('UTC', t)) AS TIMESTAMP), CAST(date_trunc('week', CAST(t AS DATE)) AS DATE) FROM p
