-- uses: market_states
SELECT * FROM market_states WHERE step BETWEEN 1 AND 1255
