-- uses: run_alerts, alert_backfill
SELECT run_id, run_date, ticker, s.action_signal AS sent_signal, r.action_signal AS restated_signal,
       CASE WHEN sent_signal = restated_signal THEN 'confirmed'
            WHEN sent_signal <> restated_signal THEN 'flipped'
            WHEN sent_signal IS NOT NULL THEN 'withdrawn'
            ELSE 'missed' END AS verdict
FROM alert_backfill s
FULL JOIN (SELECT * FROM run_alerts WHERE in_hindsight) r USING (run_id, run_date, ticker)
