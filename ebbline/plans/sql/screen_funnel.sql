-- uses: screen_readings, load_universe
SELECT symbol AS ticker, date, close, rsi, mean_volume,
       (DATE '2025-06-30' - date)::INTEGER AS days_stale,
       CASE WHEN date IS NULL THEN 'no_history'
            WHEN rsi IS NULL THEN 'no_rsi'
            WHEN rsi >= 35 - 1e-9 THEN 'rsi'
            WHEN close <= 10 THEN 'price'
            WHEN mean_volume <= 500000 THEN 'volume'
            WHEN action_signal = 'No signal' THEN 'no_signal'
            ELSE 'alert' END AS outcome
FROM load_universe LEFT JOIN screen_readings r ON r.ticker = symbol AND is_latest
WHERE eligible
