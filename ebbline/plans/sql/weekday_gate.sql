-- uses: alert_backfill
SELECT * FROM alert_backfill WHERE dayname(run_date) NOT IN ('Friday', 'Saturday')
