-- uses: causal_signal_history
WITH orders AS (
  SELECT ticker, date, close,
         lag(if(would_alert, action_signal, NULL)) OVER (PARTITION BY ticker ORDER BY date) AS side
  FROM causal_signal_history WHERE close > 0),
fills AS (
  SELECT * FROM orders WHERE side IS NOT NULL
  QUALIFY side <> lag(side, 1, 'Sell') OVER (PARTITION BY ticker ORDER BY date)),
trips AS (
  SELECT ticker, date AS bought, 1000 / close AS shares,
         lead(date) OVER w AS sold, lead(close) OVER w AS sale_price
  FROM fills WINDOW w AS (PARTITION BY ticker ORDER BY date) QUALIFY side = 'Buy'),
trip_days AS (
  SELECT * FROM (SELECT DISTINCT date FROM orders) LEFT JOIN trips ON bought <= date),
days AS (
  SELECT t.date, count(*) FILTER (bought = t.date) AS buys, count(*) FILTER (sold = t.date) AS sells,
         count(shares) FILTER (sold IS NULL OR sold > t.date) AS positions,
         coalesce(sum(shares * close) FILTER (sold IS NULL OR sold > t.date), 0) AS market_value,
         coalesce(sum(shares * sale_price) FILTER (sold <= t.date), 0) - 1000 * count(shares) AS cash
  FROM trip_days t ASOF LEFT JOIN orders o ON t.ticker = o.ticker AND t.date >= o.date
  GROUP BY t.date)
SELECT *, cash + market_value AS profit, max(profit) OVER (ORDER BY date) - profit AS drawdown
FROM days
