-- Buys with equally many Sells before them belong to one trip, which the next Sell ends.
-- uses: causal_signal_history
WITH counted AS (
  SELECT *, row_number() OVER w AS r, count(*) FILTER (action_signal = 'Sell') OVER w AS sells
  FROM causal_signal_history
  WINDOW w AS (PARTITION BY ticker ORDER BY date)),
entries AS (
  SELECT * FROM counted WHERE action_signal = 'Buy'
  QUALIFY date = min(date) OVER (PARTITION BY ticker, sells))
SELECT b.ticker, row_number() OVER (PARTITION BY b.ticker ORDER BY b.date) AS trip_no,
       b.date AS entry_date, b.close AS entry_close, s.date AS exit_date, s.close AS exit_close,
       s.r - b.r AS bars_held, s.close - b.close AS gain
FROM entries b
LEFT JOIN counted s ON s.ticker = b.ticker AND s.sells = b.sells + 1 AND s.action_signal = 'Sell'
