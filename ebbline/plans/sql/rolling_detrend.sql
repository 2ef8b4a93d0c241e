-- uses: numbered_closes
SELECT ticker, date, close, regr_slope(close, n) OVER w AS slope,
       avg(close) OVER w + slope * 124.5 AS trend, close - trend AS detrended_price
FROM numbered_closes
WINDOW w AS (PARTITION BY ticker ORDER BY n ROWS 249 PRECEDING)
QUALIFY n >= 249
