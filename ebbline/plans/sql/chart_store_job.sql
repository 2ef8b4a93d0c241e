-- uses: current_bars, load_universe
WITH bars AS (
  SELECT frequency || ':' || b.ticker AS ticker, b.ticker AS symbol, frequency,
         date_trunc(frequency, b.date)::DATE AS date, max(high) AS high, min(low) AS low,
         arg_max(close, b.date) AS close, try_cast(sum(volume) AS BIGINT) AS volume
  FROM current_bars b, (VALUES ('day'), ('week')) AS frequencies(frequency)
  WHERE b.date BETWEEN '2024-06-30' AND '2025-06-30'
  GROUP BY 1, 2, 3, 4),
prices AS (SELECT ticker AS id, date, close, 0 AS noise FROM bars),
lines AS (
  SELECT id AS ticker, date, macd, signal_line, macd_hist, rsi, action_signal
  FROM ($standard_indicators_of))
SELECT symbol AS ticker, frequency, date AS period_start, close, volume, macd, signal_line,
       macd_hist, rsi, ch_osc, action_signal,
       coalesce(date = max(date) OVER series AND action_signal <> 'No signal' AND close > 10
                AND sum(volume) OVER series // count(volume) OVER series > 500000
                AND symbol IN (SELECT symbol FROM load_universe WHERE eligible), false) AS is_alert
FROM bars JOIN lines USING (ticker, date) JOIN ($chaikin_of) USING (ticker, date)
WINDOW series AS (PARTITION BY symbol, frequency)
