-- uses: screened_bars, screen_readings
-- Two means that differ only in the last bits of the flow are equal.
WITH bars AS (SELECT * FROM screened_bars),
flows_now AS (SELECT *, 1e-14 * abs(coalesce(money_flow_volume, 0)) AS blur FROM ($chaikin_of))
SELECT ticker, date, action_signal, ch_osc, volume / mean_volume AS volume_ratio,
       coalesce(if(action_signal = 'Buy', ch_osc > blur, ch_osc < -blur), false) AS confirmed
FROM screen_readings JOIN flows_now USING (ticker, date)
WHERE is_alert
