-- The chart points of the alerted tickers in `readings`.
SELECT ticker, date, unnest([1, 1, 2, 2, 2]) AS page,
       unnest(['rsi', 'rsi', 'macd', 'macd', 'macd']) AS panel,
       unnest(['close', 'rsi', 'close', 'macd', 'signal_line']) AS series,
       unnest([close, rsi, close, macd, signal_line]) AS value,
       r % 20 = 1 AS is_tick, ticker || '_2025-06-30.pdf' AS report_name
FROM readings
WHERE ticker IN (SELECT ticker FROM readings WHERE is_alert)
