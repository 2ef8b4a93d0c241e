-- The industry of every ticker in the feed.
-- uses: load_universe
SELECT ticker, coalesce(industry, 'Unknown') AS industry
FROM (SELECT DISTINCT ticker FROM price_feed) LEFT JOIN load_universe ON symbol = ticker
