-- The record that stands for each ticker and day.
-- uses: typed_feed
SELECT * FROM typed_feed
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, record_id DESC) = 1
