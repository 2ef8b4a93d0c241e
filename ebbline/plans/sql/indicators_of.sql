-- MACD, RSI and the signal for each row of `closes`: id, date, close and any other columns.
-- The rows of one id form a series. Changes up to `noise` count as none.
WITH clocked AS MATERIALIZED (
  SELECT *, count(close) OVER s AS k, row_number() OVER s AS r,
         close - lag(close) OVER s AS raw_change,
         CASE WHEN abs(raw_change) <= noise THEN 0 ELSE raw_change END AS price_change
  FROM closes
  WINDOW s AS (PARTITION BY id ORDER BY date)),
lines AS MATERIALIZED (
  SELECT id, a.r,
         weighted_avg(b.close, pow(1 - 2 / (a.fast_span + 1), a.k - b.k))
           - weighted_avg(b.close, pow(1 - 2 / (a.slow_span + 1), a.k - b.k)) AS macd,
         a.signal_span
  FROM clocked a JOIN clocked b USING (id)
  WHERE b.close IS NOT NULL AND a.k - b.k BETWEEN 0 AND 700
  GROUP BY id, a.r, a.signal_span),
smoothed AS (
  SELECT id, a.r, a.macd,
         weighted_avg(b.macd, pow(1 - 2 / (a.signal_span + 1), a.r - b.r)) AS signal_line
  FROM lines a JOIN lines b USING (id)
  WHERE a.r - b.r BETWEEN 0 AND 700
  GROUP BY id, a.r, a.macd),
movement AS (
  SELECT id, r + later AS r, avg(greatest(price_change, 0)) AS avg_gain,
         avg(greatest(-price_change, 0)) AS avg_loss
  FROM (SELECT id, r, rsi_period, price_change, unnest(range(rsi_period)) AS later FROM clocked)
  GROUP BY 1, 2, rsi_period
  HAVING count(price_change) = rsi_period)
SELECT *, macd - signal_line AS macd_hist,
       macd_hist - lag(macd_hist) OVER (PARTITION BY id ORDER BY r) AS hist_delta,
       100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi,
       CASE WHEN rsi < 30 - 1e-9 AND macd_hist < -1e-9 AND hist_delta < -1e-9 THEN 'Buy'
            WHEN rsi < 30 - 1e-9 AND macd_hist < -1e-9 AND hist_delta > 1e-9 THEN 'Sell'
            ELSE 'No signal' END AS action_signal
FROM clocked LEFT JOIN smoothed USING (id, r) LEFT JOIN movement USING (id, r)
