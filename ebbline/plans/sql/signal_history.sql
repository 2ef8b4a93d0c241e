-- uses: screen_readings
SELECT ticker, date, close, volume, macd, signal_line, macd_hist, hist_delta, rsi, hist_min_flag,
       action_signal, mean_volume
FROM screen_readings
