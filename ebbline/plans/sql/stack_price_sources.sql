-- uses: current_bars, parse_price_payloads, parse_research_csv
SELECT 'feed' AS source, ticker, date, high, low, close, volume FROM current_bars
UNION ALL
SELECT 'payload', ticker, date, high, low, close, volume
FROM parse_price_payloads WHERE problem IS NULL
UNION ALL
SELECT 'research', ticker, date, NULL, NULL, close, volume FROM parse_research_csv
