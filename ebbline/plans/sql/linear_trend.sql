-- uses: numbered_closes
WITH fits AS (
  SELECT ticker, if(count(*) = 1, 0, regr_slope(close, n)) AS slope,
         avg(close) - slope * avg(n) AS intercept
  FROM numbered_closes GROUP BY ticker)
SELECT ticker, count(*) AS bars, min(date) AS first_date, max(date) AS last_date, slope, intercept,
       sqrt(avg(pow(close - intercept - slope * n, 2))) AS rmse
FROM numbered_closes JOIN fits USING (ticker)
GROUP BY ticker, slope, intercept
