-- uses: current_bars
WITH pairs AS (
  SELECT ticker, date, close,
         lag(date) OVER w AS previous_date, lag(close) OVER w AS previous_close,
         count(close) OVER recent = 15 AND min(close) OVER recent = max(close) OVER recent
           AND close IS DISTINCT FROM lag(close, 15) OVER w AS frozen
  FROM current_bars
  WINDOW w AS (PARTITION BY ticker ORDER BY date),
         recent AS (PARTITION BY ticker ORDER BY date ROWS 14 PRECEDING))
SELECT ticker, date, 'gap' AS kind, close, previous_date, previous_close
FROM pairs WHERE date - previous_date > 7
UNION ALL
SELECT ticker, date, 'jump', close, previous_date, previous_close
FROM pairs
WHERE close > 0 AND previous_close > 0
  AND greatest(close, previous_close) - 1.5 * least(close, previous_close) > 1e-9
UNION ALL
SELECT ticker, date, 'frozen', close, previous_date, previous_close FROM pairs WHERE frozen
