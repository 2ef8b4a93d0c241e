-- uses: current_bars, exclude_industry
SELECT ticker, date, close, volume FROM current_bars
WHERE ticker IN (SELECT symbol FROM exclude_industry)
