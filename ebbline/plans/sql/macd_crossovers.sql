-- uses: daily_indicators
WITH crossings AS (
  SELECT * FROM daily_indicators
  WHERE abs(macd_hist) > 1e-9
  QUALIFY sign(macd_hist) <> lag(sign(macd_hist)) OVER (PARTITION BY ticker ORDER BY date))
SELECT ticker, date, if(macd_hist > 0, 'up', 'down') AS direction, close, macd, macd_hist,
       r - lag(r) OVER (PARTITION BY ticker ORDER BY date) AS bars_since_previous
FROM crossings
