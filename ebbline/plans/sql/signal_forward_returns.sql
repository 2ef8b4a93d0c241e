-- uses: forward_returns
SELECT industry, action_signal, horizon, count(*) AS observations, avg(gain) AS mean_return,
       median(gain) AS median_return, avg((later_close > close)::INTEGER) AS up_share
FROM forward_returns WHERE gain IS NOT NULL
GROUP BY industry, action_signal, horizon
