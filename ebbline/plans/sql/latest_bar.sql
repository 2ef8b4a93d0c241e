-- uses: screened_bars
SELECT ticker, date, close, volume FROM screened_bars
QUALIFY date = max(date) OVER (PARTITION BY ticker)
