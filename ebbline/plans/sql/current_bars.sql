-- uses: standing_records
SELECT ticker, date, high, low, close, volume, record_id FROM standing_records
