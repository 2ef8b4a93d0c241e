-- uses: newest_payloads, readable_payloads, parse_price_payloads
SELECT n.ticker,
       CASE WHEN payload_id IS NULL OR max(len(elements)) = 0 THEN 'no_data'
            WHEN count(record_no) = 0 THEN 'bad_payload'
            WHEN bool_or(problem = 'bad_date') THEN 'bad_date'
            WHEN bool_or(problem = 'bad_number') THEN 'bad_number'
            WHEN count(volume) = 0 THEN 'no_volume'
            WHEN count(DISTINCT date) < count(*) THEN 'duplicate_date' END AS reason,
       payload_id
FROM newest_payloads n
LEFT JOIN (SELECT * FROM readable_payloads WHERE len(elements) = 0) USING (payload_id)
LEFT JOIN parse_price_payloads USING (payload_id)
GROUP BY n.ticker, payload_id
HAVING reason IS NOT NULL
