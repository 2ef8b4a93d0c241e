-- uses: current_bars
SELECT ticker, date, close, volume FROM current_bars
WHERE date BETWEEN DATE '2024-06-30' AND DATE '2025-06-30'
