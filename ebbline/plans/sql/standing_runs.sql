-- The last run of each run date, with the dates numbered in order.
SELECT run_date, arg_max(run_id, (started_at, run_id)) AS run_id,
       row_number() OVER (ORDER BY run_date) AS day_no
FROM screen_runs GROUP BY run_date
