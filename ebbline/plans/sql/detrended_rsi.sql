-- uses: detrended_indicators
SELECT ticker, date, close AS detrended_price_adj, rsi FROM detrended_indicators
