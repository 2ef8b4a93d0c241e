-- Sums the expected rewards of the next 60 moves. Later ones weigh under 1e-18.
-- uses: state_transitions
WITH RECURSIVE terms AS (
  SELECT ticker, from_state AS state, 0 AS moves, sum(probability * mean_reward) AS term
  FROM state_transitions GROUP BY ticker, from_state
  UNION ALL
  SELECT t.ticker, from_state, moves + 1, sum(0.5 * probability * term)
  FROM terms JOIN state_transitions t ON t.ticker = terms.ticker AND to_state = state
  WHERE moves < 60
  GROUP BY t.ticker, from_state, moves)
SELECT ticker, state, coalesce(sum(term) FILTER (moves = 0), 0) AS next_reward,
       coalesce(sum(term), 0) AS state_value
FROM (SELECT DISTINCT ticker, unnest([from_state, to_state]) AS state FROM state_transitions)
LEFT JOIN terms USING (ticker, state)
GROUP BY ticker, state
