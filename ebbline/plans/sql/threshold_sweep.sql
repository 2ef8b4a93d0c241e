-- uses: forward_returns
WITH grid AS (
  SELECT *, unnest([100000, 500000, 1000000])::BIGINT AS min_volume
  FROM (SELECT *, unnest([5, 10, 20]) AS min_close
        FROM (SELECT unnest([20, 25, 30, 35]) AS max_rsi))),
falling AS (
  SELECT * FROM forward_returns WHERE horizon = 5 AND macd_hist < -1e-9 AND hist_delta < -1e-9)
SELECT max_rsi, min_close, min_volume, count(ticker) AS hits, count(DISTINCT ticker) AS tickers,
       count(gain) AS observations, avg(gain) AS mean_return, avg((gain > 0)::INTEGER) AS up_share
FROM grid
LEFT JOIN falling ON rsi < max_rsi - 1e-9 AND close > min_close + 1e-9 AND mean_volume > min_volume
GROUP BY max_rsi, min_close, min_volume
