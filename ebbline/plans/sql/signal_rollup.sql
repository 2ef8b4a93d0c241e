-- uses: causal_signal_history, ticker_industries
SELECT ['industry_month', 'industry', 'month', 'total'][grouping(sector, period) + 1] AS level,
       coalesce(sector, 'ALL') AS industry, coalesce(period, 'ALL') AS month, count(*) AS bars,
       count(*) FILTER (action_signal = 'Buy') AS buys,
       count(*) FILTER (action_signal = 'Sell') AS sells,
       count(*) FILTER (would_alert) AS alerts, count(DISTINCT ticker) AS tickers,
       count(DISTINCT ticker) FILTER (would_alert) AS alerted_tickers
FROM (SELECT ticker, action_signal, would_alert,
             industry AS sector, strftime(date, '%Y-%m') AS period
      FROM causal_signal_history JOIN ticker_industries USING (ticker))
GROUP BY CUBE (sector, period)
