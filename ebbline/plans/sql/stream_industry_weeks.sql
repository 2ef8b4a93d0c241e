-- uses: current_bars, ticker_industries
SELECT industry, date_trunc('week', date)::DATE AS week_start, count(*) AS bars,
       count(DISTINCT ticker) AS tickers, TRY_CAST(sum(b.volume) AS BIGINT) AS volume,
       sum(close * b.volume) AS traded_value
FROM current_bars b JOIN ticker_industries USING (ticker)
GROUP BY industry, week_start
