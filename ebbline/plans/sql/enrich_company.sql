-- uses: latest_bar
SELECT ticker, date, close, volume, listing_id, company_name, industry
FROM latest_bar LEFT JOIN listings USING (ticker)
