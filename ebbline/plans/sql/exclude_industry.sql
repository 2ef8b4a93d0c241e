SELECT listing_id, symbol, ticker, company_name, industry
FROM listings WHERE industry IS DISTINCT FROM 'Mining'
