-- uses: numbered_closes, linear_trend
SELECT ticker, date, n, close, intercept + slope * n AS trend, close - trend AS detrended_price,
       detrended_price + abs(min(detrended_price) OVER (PARTITION BY ticker)) AS detrended_price_adj
FROM numbered_closes JOIN linear_trend USING (ticker)
