-- Each row of `candidates` with its tie groups, by RSI and then by histogram, within its `scope`.
WITH rsi_gaps AS (
  SELECT *, rsi - lag(rsi) OVER (PARTITION BY scope ORDER BY rsi) AS rsi_gap FROM candidates),
rsi_ties AS (
  SELECT *, count(*) FILTER (rsi_gap > 1e-9) OVER (PARTITION BY scope ORDER BY rsi) AS rsi_tie
  FROM rsi_gaps),
hist_gaps AS (
  SELECT *, macd_hist - lag(macd_hist) OVER (PARTITION BY scope, rsi_tie ORDER BY macd_hist) AS gap
  FROM rsi_ties)
SELECT *,
       count(*) FILTER (gap > 1e-9) OVER (PARTITION BY scope, rsi_tie ORDER BY macd_hist) AS hist_tie
FROM hist_gaps
