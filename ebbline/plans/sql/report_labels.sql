-- uses: distinct_tickers
SELECT ticker, ticker || '_2025-06-30.pdf' AS report_name, 'Momentum Alert, 2025-06-30' AS subject
FROM distinct_tickers
