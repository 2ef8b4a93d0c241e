-- uses: signal_history, daily_alerts
SELECT * FROM signal_history WHERE ticker IN (SELECT ticker FROM daily_alerts)
