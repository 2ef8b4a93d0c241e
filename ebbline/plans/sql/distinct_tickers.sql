-- uses: daily_alerts
SELECT DISTINCT ticker FROM daily_alerts
