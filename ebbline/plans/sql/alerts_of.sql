-- The published form of the alerting bars in `readings`.
WITH candidates AS (SELECT *, 0 AS scope FROM readings WHERE is_alert)
SELECT row_number() OVER (ORDER BY rsi_tie, hist_tie, ticker, listing_id) AS alert_no,
       ticker, company_name, industry, date, close, rsi, macd_hist, mean_volume, action_signal
FROM ($ties_of) LEFT JOIN listings USING (ticker)
