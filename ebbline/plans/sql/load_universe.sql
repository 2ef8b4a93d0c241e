SELECT symbol, company_name, coalesce(industry, 'Unknown') AS industry,
       l.industry IS DISTINCT FROM 'Mining' AS eligible,
       count(*) OVER (PARTITION BY symbol) AS listing_rows,
       (SELECT count(*) FROM listings m WHERE m.ticker = l.symbol) AS ticker_matches
FROM listings l
WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY eligible DESC, listing_id) = 1
