-- Money flow and its non-accumulating oscillator for each row of `bars`.
-- Both means are taken relative to the current flow, which keeps their difference precise.
WITH flows AS MATERIALIZED (
  SELECT ticker, date, row_number() OVER f AS r,
         CASE WHEN high = low THEN 0
              ELSE (2 * close - high - low) / (high - low) * volume END AS flow,
         count(flow) OVER f AS k
  FROM bars
  WINDOW f AS (PARTITION BY ticker ORDER BY date)),
means AS (
  SELECT ticker, a.k,
         weighted_avg(b.flow - a.flow, pow(3 / 4, a.r - b.r))
           - weighted_avg(b.flow - a.flow, pow(10 / 11, a.r - b.r)) AS ch_osc
  FROM flows a JOIN flows b USING (ticker)
  WHERE a.flow IS NOT NULL AND b.flow IS NOT NULL AND a.r - b.r BETWEEN 0 AND 700
  GROUP BY ticker, a.k)
SELECT ticker, date, flow AS money_flow_volume, ch_osc FROM flows LEFT JOIN means USING (ticker, k)
