-- uses: screen_readings, ticker_industries
WITH candidates AS (
  SELECT *, industry AS scope FROM screen_readings JOIN ticker_industries USING (ticker)
  WHERE is_latest AND rsi IS NOT NULL AND close > 10 AND mean_volume > 500000)
SELECT industry,
       (row_number() OVER (PARTITION BY industry ORDER BY rsi_tie, hist_tie, ticker))::INTEGER
         AS place,
       ticker, date, close, rsi, macd_hist, action_signal
FROM ($ties_of)
QUALIFY place <= 5
