-- uses: current_bars
SELECT ticker, frequency, date_trunc(frequency, date)::DATE AS period_start,
       max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
       TRY_CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars, max(date) AS last_date
FROM (SELECT *, unnest(['week', 'month', 'year']) AS frequency FROM current_bars)
GROUP BY ticker, frequency, period_start
