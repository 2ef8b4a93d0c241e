-- uses: signal_history
SELECT ticker, date, close, rsi, macd_hist, mean_volume, action_signal FROM signal_history
WHERE rsi < 35 AND close > 10 AND mean_volume > 500000 AND action_signal <> 'No signal'
