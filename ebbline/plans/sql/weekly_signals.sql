-- uses: resample_bars, load_universe
WITH prices AS (
  SELECT ticker AS id, period_start AS date, close, 0 AS noise FROM resample_bars
  WHERE frequency = 'week' AND ticker IN (SELECT symbol FROM load_universe WHERE eligible))
SELECT id AS ticker, date AS week_start, close, macd_hist, hist_delta, rsi, action_signal
FROM ($standard_indicators_of)
