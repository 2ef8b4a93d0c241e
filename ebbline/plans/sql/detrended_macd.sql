-- uses: detrended_indicators
SELECT ticker, date, close AS detrended_price_adj, macd, signal_line, macd_hist
FROM detrended_indicators
