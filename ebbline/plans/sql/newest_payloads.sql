-- Each eligible symbol's newest response, if it has any.
-- uses: load_universe
SELECT symbol AS ticker, payload_id
FROM load_universe LEFT JOIN price_payloads p ON p.ticker = symbol
WHERE eligible
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, payload_id DESC) = 1
