-- uses: causal_signal_history
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS age
  FROM causal_signal_history),
oversold AS (
  SELECT *, age - row_number() OVER (PARTITION BY ticker ORDER BY age) AS episode
  FROM numbered WHERE rsi < 30 - 1e-9)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS bars,
       min(rsi) AS lowest_rsi, min(close) AS lowest_close,
       first(date ORDER BY close, date) AS trough_date,
       count(*) FILTER (action_signal = 'Buy') AS buys,
       count(*) FILTER (action_signal = 'Sell') AS sells, min(age) = 1 AS is_open
FROM oversold GROUP BY ticker, episode
