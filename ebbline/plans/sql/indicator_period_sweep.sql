-- uses: signal_history
WITH spans AS (
  SELECT ticker, date, close, unnest([12, 8, 5]) AS fast_span, unnest([26, 17, 35]) AS slow_span,
         unnest([9, 9, 5]) AS signal_span
  FROM signal_history),
closes AS (
  SELECT dense_rank() OVER (ORDER BY ticker, fast_span, rsi_period) AS id, *, 0 AS noise
  FROM (SELECT *, unnest([7, 14, 21]) AS rsi_period FROM spans))
SELECT ticker, fast_span, slow_span, signal_span, rsi_period,
       count(*) FILTER (action_signal = 'Buy') AS buys,
       count(*) FILTER (action_signal = 'Sell') AS sells,
       arg_max(action_signal, date) AS latest_signal
FROM ($indicators_of)
GROUP BY ticker, fast_span, slow_span, signal_span, rsi_period
