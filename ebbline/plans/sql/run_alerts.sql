-- Each run's alerts as it saw the feed, and again `in_hindsight` of all records.
-- uses: typed_feed, load_universe
WITH views AS (
  SELECT *, row_number() OVER (ORDER BY run_id, in_hindsight) AS view_no
  FROM (SELECT *, unnest([false, true]) AS in_hindsight FROM screen_runs)),
lookbacks AS (
  SELECT dense_rank() OVER (ORDER BY view_no, ticker) AS id,
         run_id, run_date, in_hindsight, ticker, date, close, volume
  FROM views JOIN typed_feed ON date BETWEEN run_date - 365 AND run_date
  WHERE (in_hindsight OR fetched_at <= started_at)
    AND ticker IN (SELECT symbol FROM load_universe WHERE eligible)
  QUALIFY row_number() OVER (
    PARTITION BY view_no, ticker, date ORDER BY fetched_at DESC, record_id DESC) = 1)
SELECT in_hindsight, run_id, run_date, ticker, date, close, rsi, macd_hist, mean_volume,
       action_signal
FROM ($history_of)
WHERE is_alert
