-- uses: load_universe
SELECT payload_id, ticker, fetched_at,
       CASE WHEN row_number() OVER newest_first > 1 THEN 'superseded'
            WHEN ticker IN (SELECT symbol FROM load_universe WHERE eligible) THEN 'current'
            ELSE 'unscreened' END AS status
FROM price_payloads
WINDOW newest_first AS (PARTITION BY ticker ORDER BY fetched_at DESC, payload_id DESC)
