-- uses: standing_runs, alert_backfill
SELECT run_date, run_id, (isodow(run_date) - 1)::INTEGER AS weekday,
       isodow(run_date) - 1 NOT IN (4, 5) AS is_due, 'Momentum Alert, ' || run_date AS subject,
       count(*) FILTER (action_signal = 'Buy') AS buys,
       count(*) FILTER (action_signal = 'Sell') AS sells,
       coalesce(list(ticker || '_' || run_date || '.pdf') FILTER (ticker IS NOT NULL), [])
         .list_sort() AS report_names
FROM standing_runs LEFT JOIN alert_backfill USING (run_id, run_date)
GROUP BY run_date, run_id
