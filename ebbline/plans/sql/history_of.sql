-- The signal history of each series in `lookbacks`: id, ticker, date, close and volume.
WITH prices AS (
  SELECT *, 0 AS noise, (sum(volume) OVER h // count(volume) OVER h)::BIGINT AS mean_volume
  FROM lookbacks
  WINDOW h AS (PARTITION BY id)
  QUALIFY mean_volume IS NOT NULL)
SELECT *,
       if(macd_hist <= min(macd_hist) OVER (PARTITION BY id) + 1e-9, 'below', 'above')
         AS hist_min_flag,
       date = max(date) OVER (PARTITION BY id) AS is_latest,
       is_latest AND rsi < 35 AND close > 10 AND mean_volume > 500000
         AND action_signal <> 'No signal' AS is_alert
FROM ($standard_indicators_of)
