-- uses: market_states, ticker_industries
SELECT industry, a.state, count(*) AS steps, count(DISTINCT a.ticker) AS tickers,
       avg((a.reward > 0)::INTEGER) AS up_share, avg((b.reward > 0)::INTEGER) AS next_up_share
FROM market_states a JOIN ticker_industries USING (ticker)
JOIN market_states b ON b.ticker = a.ticker AND b.step = a.step + 1
WHERE a.state IS NOT NULL AND a.reward IS NOT NULL
GROUP BY industry, a.state
