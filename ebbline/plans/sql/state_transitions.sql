-- uses: market_states
SELECT a.ticker, a.state AS from_state, b.state AS to_state, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.ticker, a.state) AS probability,
       avg(b.reward) AS mean_reward
FROM market_states a JOIN market_states b ON b.ticker = a.ticker AND b.step = a.step + 1
WHERE a.state IS NOT NULL AND b.state IS NOT NULL
GROUP BY a.ticker, a.state, b.state
