-- Weights more than 700 values back are under 1e-23 and are left out, here and in all other means.
-- uses: current_bars
WITH clocked AS (
  SELECT ticker, date, close, count(close) OVER w AS k, row_number() OVER w AS r,
         CASE WHEN count(close) OVER recent = 14 THEN avg(close) OVER recent END AS rolling_mean
  FROM current_bars
  WINDOW w AS (PARTITION BY ticker ORDER BY date),
         recent AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING)),
means AS (
  SELECT ticker, a.k, weighted_avg(b.close, pow(11 / 13, a.k - b.k)) AS ewma_span,
         weighted_avg(b.close, pow(3 / 4, a.r - b.r)) AS ewma_com
  FROM clocked a JOIN clocked b USING (ticker)
  WHERE a.close IS NOT NULL AND b.close IS NOT NULL AND a.k - b.k BETWEEN 0 AND 700
  GROUP BY ALL)
SELECT ticker, date, rolling_mean, ewma_span, ewma_com
FROM clocked LEFT JOIN means USING (ticker, k)
