-- uses: market_states
SELECT ticker, step, date, state, reward, price,
       row_number() OVER (PARTITION BY ticker, state ORDER BY step) AS visit,
       0.9 * pow(0.975, visit - 1) AS epsilon
FROM market_states WHERE state IS NOT NULL AND step BETWEEN 1 AND 1255
