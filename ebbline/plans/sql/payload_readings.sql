-- The signal history of each symbol's newest response, unless that is in quarantine.
-- uses: newest_payloads, parse_price_payloads, quarantine_tickers
WITH lookbacks AS (
  SELECT ticker AS id, ticker, date, close, volume
  FROM parse_price_payloads
  SEMI JOIN newest_payloads USING (payload_id) ANTI JOIN quarantine_tickers USING (ticker)
  WHERE date BETWEEN DATE '2024-06-30' AND DATE '2025-06-30')
SELECT * FROM ($history_of)
