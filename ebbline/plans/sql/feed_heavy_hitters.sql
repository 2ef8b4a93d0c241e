SELECT date_trunc('month', fetched_at)::DATE AS month, ticker,
       (sum(count(*)) OVER (PARTITION BY month))::BIGINT AS month_rows, count(*) AS estimated_rows
FROM price_feed
GROUP BY month, ticker
QUALIFY estimated_rows * 100 >= month_rows
