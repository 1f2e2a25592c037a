-- Months to recompute after deal edits in the two days up to the end of 2026-06-30.
WITH changed AS (SELECT * FROM deals WHERE modified_at >= TIMESTAMPTZ '2026-06-29 00:00:00+00' AND modified_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
m AS (SELECT date_trunc('month', CAST(created_at AS DATE)) AS month, 'created' AS kind FROM changed
      WHERE CAST(created_at AS DATE) >= DATE '2025-01-01' AND CAST(created_at AS DATE) < DATE '2026-07-01'
      UNION SELECT date_trunc('month', move_in), 'move_in' FROM changed
      WHERE move_in >= DATE '2025-01-01' AND move_in < DATE '2026-10-01'
      UNION SELECT DATE '2026-06-01', 'created'
      UNION SELECT CAST(m AS DATE), 'move_in' FROM range(DATE '2026-06-01', DATE '2026-10-01', INTERVAL 1 MONTH) t(m))
SELECT DISTINCT CAST(month AS DATE), kind FROM m
