-- Each row of the causal history with its industry and its return, if any, at three horizons.
-- uses: causal_signal_history, ticker_industries
SELECT *, lead(close, horizon) OVER (PARTITION BY ticker, horizon ORDER BY date) AS later_close,
       CASE WHEN close > 0 AND later_close > 0 THEN later_close / close - 1 END AS gain
FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM causal_signal_history)
JOIN ticker_industries USING (ticker)
