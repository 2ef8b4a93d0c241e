-- uses: daily_indicators
SELECT ticker, date, (abs(price_change) + price_change) / 2 AS gain,
       (abs(price_change) - price_change) / 2 AS loss
FROM daily_indicators
