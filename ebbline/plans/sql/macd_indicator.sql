-- uses: daily_indicators
SELECT ticker, date, close, macd, signal_line, macd_hist, hist_delta FROM daily_indicators
