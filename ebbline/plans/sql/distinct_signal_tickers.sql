-- uses: causal_signal_history
SELECT d.date, count(DISTINCT ticker) AS active_tickers,
       count(DISTINCT ticker) FILTER (action_signal <> 'No signal') AS signal_tickers,
       count(DISTINCT ticker) FILTER (would_alert) AS alert_tickers
FROM (SELECT DISTINCT date FROM causal_signal_history) d
JOIN causal_signal_history h ON h.date BETWEEN d.date - 29 AND d.date
GROUP BY d.date
