-- uses: daily_indicators
SELECT ticker, date, price_change, avg_gain, avg_loss, rsi FROM daily_indicators
