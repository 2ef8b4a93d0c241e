-- uses: chaikin_oscillator
WITH line AS MATERIALIZED (
  SELECT ticker, date, row_number() OVER w AS r, sum(money_flow_volume) OVER w AS ad_line
  FROM chaikin_oscillator
  WINDOW w AS (PARTITION BY ticker ORDER BY date))
SELECT ticker, a.date, a.ad_line,
       weighted_avg(b.ad_line, pow(1 / 2, a.r - b.r))
         - weighted_avg(b.ad_line, pow(9 / 11, a.r - b.r)) AS ch_osc
FROM line a JOIN line b USING (ticker)
WHERE a.r - b.r BETWEEN 0 AND 700
GROUP BY ticker, a.date, a.ad_line
