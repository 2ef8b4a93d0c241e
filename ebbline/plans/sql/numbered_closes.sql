-- The bars that have a close, numbered from 0.
-- uses: current_bars
SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) - 1 AS n, close
FROM current_bars WHERE close IS NOT NULL
