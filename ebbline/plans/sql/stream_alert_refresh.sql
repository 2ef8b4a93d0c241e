-- uses: daily_alerts
SELECT * FROM daily_alerts
