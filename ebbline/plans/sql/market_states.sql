-- uses: detrended_indicators
SELECT ticker, n - 15 AS step, date, price, rsi, macd_hist,
       CASE WHEN n > 15 THEN price_change END AS reward,
       'RSI<' || [bound FOR bound IN [25, 50, 75, 100] IF rsi < bound - 1e-9][1]
         || CASE WHEN macd_hist < -1e-9 THEN ' & MACD < 0'
                 WHEN macd_hist > 1e-9 THEN ' & MACD > 0' END AS state
FROM detrended_indicators WHERE n >= 15
