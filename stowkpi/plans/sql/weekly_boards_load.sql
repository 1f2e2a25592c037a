-- Stored boards as one row per metric entry and week.
WITH e AS (SELECT board_id, site, weeks, unnest(range(1, len(metrics) + 1)) AS entry, metrics FROM weekly_boards),
c AS (SELECT board_id, entry, unnest(range(1, len(weeks) + 1)) AS n, site, metrics[entry] AS m, weeks FROM e),
t AS (SELECT *, trim(m."values"[n]) AS raw, CASE WHEN raw NOT IN ('', '—') AND NOT starts_with(raw, '#') THEN raw END AS cell FROM c)
SELECT board_id, entry, n, site, m.section, m.metric, weeks[n], cell,
  CASE WHEN regexp_full_match(regexp_replace(cell, '[£%,]', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(regexp_replace(cell, '[£%,]', '', 'g') AS DECIMAL(18,2)) END
FROM t
