-- Each update multiplies the value by 1.4 and adds 0.8 times the reward.
-- uses: training_steps, causal_signal_history
WITH decided AS (
  SELECT ticker, state, step, reward,
         CASE action_signal WHEN 'Buy' THEN 'B' WHEN 'Sell' THEN 'S' ELSE 'H' END AS action,
         row_number() OVER (PARTITION BY ticker, state, action ORDER BY step DESC) - 1 AS later
  FROM training_steps JOIN causal_signal_history USING (ticker, date))
SELECT ticker, state, action, count(*) AS updates, max(step) AS last_step,
       sum(0.8 * reward * pow(1.4, later)) AS q_value
FROM decided GROUP BY ticker, state, action
