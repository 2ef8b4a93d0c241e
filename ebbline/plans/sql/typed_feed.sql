-- Every row of the feed, with its date (null if unusable) and finite or null prices.
SELECT record_id, ticker,
       CASE WHEN regexp_full_match(date_text[:10], '\d{4}-\d\d-\d\d') AND date_text[:4] <> '0000'
            THEN TRY_CAST(date_text[:10] AS DATE) END AS date,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       CASE WHEN isfinite(close) THEN close END AS close,
       volume, fetched_at
FROM price_feed
