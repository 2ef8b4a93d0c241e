-- uses: readable_payloads
WITH elements AS (
  SELECT payload_id, ticker, generate_subscripts(elements, 1) - 1 AS record_no,
         json_extract_string(unnest(elements), ['date', 'high', 'low', 'close', 'volume']) AS texts
  FROM readable_payloads),
numbers AS (
  SELECT *, [CASE WHEN regexp_full_match(t, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                   AND isfinite(TRY_CAST(t AS DOUBLE)) THEN t END FOR t IN texts] AS numerals
  FROM elements),
typed AS (
  SELECT payload_id, record_no::INTEGER AS record_no, ticker,
         CASE WHEN regexp_full_match(texts[1][:10], '\d{4}-\d\d-\d\d') AND texts[1][:4] <> '0000'
              THEN TRY_CAST(texts[1][:10] AS DATE) END AS date,
         numerals[2]::DOUBLE AS high, numerals[3]::DOUBLE AS low, numerals[4]::DOUBLE AS close,
         CASE WHEN numerals[5]::DOUBLE % 1 = 0 THEN TRY_CAST(numerals[5] AS BIGINT) END AS volume,
         texts
  FROM numbers)
SELECT * EXCLUDE (texts),
       CASE WHEN date IS NULL THEN 'bad_date'
            WHEN texts[4] IS NOT NULL AND close IS NULL
              OR texts[5] IS NOT NULL AND volume IS NULL THEN 'bad_number' END AS problem
FROM typed
