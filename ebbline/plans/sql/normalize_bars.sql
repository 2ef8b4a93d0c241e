-- uses: typed_feed
SELECT ticker, date, high, low, close, volume, fetched_at, record_id
FROM typed_feed WHERE date IS NOT NULL
