-- uses: current_bars
SELECT ticker, 'RSI<' || unnest([25, 50, 75, 100]) || ' & MACD ' || sign || ' 0' AS state,
       0::BIGINT AS visits, 0.9e0 AS epsilon, 0e0 AS q_buy, 0e0 AS q_sell, 0e0 AS q_hold
FROM (SELECT DISTINCT ticker, unnest(['<', '>']) AS sign FROM current_bars)
