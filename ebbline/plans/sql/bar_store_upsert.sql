-- uses: standing_records, standing_payload_records
WITH merged AS (
  SELECT ticker, date,
         {'high': s.high, 'low': s.low, 'close': s.close, 'volume': s.volume} AS known,
         {'high': i.high, 'low': i.low, 'close': i.close, 'volume': i.volume} AS incoming,
         CASE WHEN s.fetched_at IS NULL THEN 'inserted'
              WHEN i.fetched_at > s.fetched_at AND incoming IS DISTINCT FROM known THEN 'updated'
              ELSE 'kept' END AS outcome
  FROM standing_records s FULL JOIN standing_payload_records i USING (ticker, date))
SELECT ticker, date, unnest(CASE WHEN outcome = 'kept' THEN known ELSE incoming END), outcome
FROM merged
