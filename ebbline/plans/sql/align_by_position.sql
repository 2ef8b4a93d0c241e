-- uses: current_bars, detrended_prices
SELECT ticker, n, date, b.close, volume, detrended_price
FROM current_bars b JOIN detrended_prices USING (ticker, date)
