-- uses: standing_payload_records
SELECT ticker, date, high, low, close, volume, payload_id FROM standing_payload_records
