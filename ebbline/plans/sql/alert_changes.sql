-- uses: standing_runs, alert_backfill
WITH alerts AS (
  SELECT day_no, ticker, action_signal,
         day_no - row_number() OVER (PARTITION BY ticker ORDER BY day_no) AS spell
  FROM standing_runs JOIN alert_backfill USING (run_id)),
today AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, spell ORDER BY day_no) AS streak FROM alerts),
yesterday AS (SELECT day_no + 1 AS day_no, ticker, action_signal AS previous_signal FROM alerts)
SELECT run_date, ticker, action_signal, previous_signal,
       CASE WHEN previous_signal IS NULL THEN 'new'
            WHEN action_signal IS NULL THEN 'dropped'
            WHEN action_signal = previous_signal THEN 'kept'
            ELSE 'flipped' END AS change,
       coalesce(streak, 0) AS streak
FROM today FULL JOIN yesterday USING (day_no, ticker) JOIN standing_runs USING (day_no)
