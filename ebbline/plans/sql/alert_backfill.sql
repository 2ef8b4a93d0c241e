-- uses: run_alerts
SELECT * EXCLUDE (in_hindsight) FROM run_alerts WHERE NOT in_hindsight
