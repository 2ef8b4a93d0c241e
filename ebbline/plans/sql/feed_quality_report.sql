-- uses: typed_feed, current_bars
WITH landed AS (
  SELECT ticker, count(*) AS landed_rows, count(DISTINCT record_id) AS records,
         count(DISTINCT record_id) FILTER (date IS NULL) AS bad_dates,
         count(DISTINCT record_id) FILTER (fetched_at::DATE > date) AS late_records
  FROM typed_feed GROUP BY ticker)
SELECT ticker, landed_rows, records, bad_dates, late_records, count(date) AS bars,
       count(date) FILTER (close IS NULL) AS null_closes,
       count(date) FILTER (volume IS NULL) AS null_volumes,
       count(*) FILTER (close <= 0) AS nonpositive_closes,
       count(*) FILTER (high < low OR close > high OR close < low) AS bad_ranges,
       min(date) AS first_date, max(date) AS last_date,
       ticker IN (SELECT symbol FROM listings WHERE symbol IS NOT NULL) AS is_listed
FROM landed LEFT JOIN current_bars USING (ticker)
GROUP BY ticker, landed_rows, records, bad_dates, late_records
