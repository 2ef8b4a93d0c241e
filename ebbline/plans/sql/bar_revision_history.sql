-- uses: typed_feed
WITH starts AS (
  SELECT * FROM (SELECT DISTINCT * FROM typed_feed WHERE date IS NOT NULL)
  WINDOW w AS (PARTITION BY ticker, date ORDER BY fetched_at, record_id)
  QUALIFY row_number() OVER w = 1
       OR high IS DISTINCT FROM lag(high) OVER w OR low IS DISTINCT FROM lag(low) OVER w
       OR close IS DISTINCT FROM lag(close) OVER w OR volume IS DISTINCT FROM lag(volume) OVER w)
SELECT ticker, date, high, low, close, volume, row_number() OVER v AS version,
       fetched_at AS valid_from, lead(fetched_at) OVER v AS valid_to
FROM starts
WINDOW v AS (PARTITION BY ticker, date ORDER BY fetched_at, record_id)
