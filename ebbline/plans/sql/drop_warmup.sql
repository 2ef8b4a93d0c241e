-- uses: numbered_closes
SELECT ticker, date, close, n, n - 15 AS step FROM numbered_closes WHERE n >= 15
