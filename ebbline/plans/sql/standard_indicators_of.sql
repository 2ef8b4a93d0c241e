-- The same for each row of `prices`, with the standard spans and period.
WITH closes AS (
  SELECT *, 12 AS fast_span, 26 AS slow_span, 9 AS signal_span, 14 AS rsi_period FROM prices)
SELECT * FROM ($indicators_of)
