-- uses: numbered_closes
WITH sized AS (
  SELECT *, count(*) OVER (PARTITION BY ticker) - 20 AS train_bars FROM numbered_closes),
fits AS (
  SELECT ticker, regr_slope(close, n) AS slope, regr_intercept(close, n) AS intercept,
         arg_max(close, n) AS last_close
  FROM sized WHERE n < train_bars AND train_bars >= 20 GROUP BY ticker)
SELECT ticker, train_bars, slope, intercept,
       sqrt(avg(pow(close - intercept - slope * n, 2))) AS trend_rmse,
       sqrt(avg(pow(close - last_close, 2))) AS naive_rmse
FROM sized JOIN fits USING (ticker)
WHERE n >= train_bars
GROUP BY ticker, train_bars, slope, intercept
