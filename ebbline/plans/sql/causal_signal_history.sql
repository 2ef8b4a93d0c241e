-- uses: daily_indicators, load_universe
SELECT ticker, date, close, macd_hist, hist_delta, rsi, action_signal,
       (sum(volume) OVER w // count(volume) OVER w)::BIGINT AS mean_volume,
       if(macd_hist <= min(macd_hist) OVER w + 1e-9, 'below', 'above') AS hist_min_flag,
       coalesce(action_signal <> 'No signal' AND close > 10 AND mean_volume > 500000, false)
         AS would_alert
FROM daily_indicators
WHERE ticker IN (SELECT symbol FROM load_universe WHERE eligible)
WINDOW w AS (PARTITION BY ticker ORDER BY date RANGE INTERVAL 365 DAYS PRECEDING)
