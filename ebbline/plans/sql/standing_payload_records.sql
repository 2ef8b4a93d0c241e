-- The sound response record that stands for each ticker and day.
-- uses: parse_price_payloads
SELECT r.*, p.fetched_at
FROM parse_price_payloads r JOIN price_payloads p USING (payload_id)
WHERE problem IS NULL
QUALIFY row_number() OVER (
  PARTITION BY r.ticker, date ORDER BY fetched_at DESC, payload_id DESC, record_no DESC) = 1
