-- uses: signal_history, ticker_industries
SELECT industry, date, count(*) AS tickers, count(*) FILTER (rsi < 30 - 1e-9) AS oversold,
       count(*) FILTER (macd_hist > 1e-9) AS positive_momentum,
       count(*) FILTER (action_signal = 'Buy') AS buys,
       count(*) FILTER (action_signal = 'Sell') AS sells, median(rsi) AS median_rsi
FROM signal_history JOIN ticker_industries USING (ticker)
GROUP BY industry, date
