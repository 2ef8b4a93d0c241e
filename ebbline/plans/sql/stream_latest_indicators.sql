-- uses: daily_indicators
SELECT ticker, r AS bars, date, close, macd, signal_line, macd_hist, rsi, action_signal
FROM daily_indicators
QUALIFY date = max(date) OVER (PARTITION BY ticker)
