-- All indicators of the shifted, detrended price.
-- uses: detrended_prices
WITH prices AS (
  SELECT ticker AS id, ticker, date, n, close AS price, detrended_price_adj AS close, 1e-9 AS noise
  FROM detrended_prices)
SELECT * FROM ($standard_indicators_of)
