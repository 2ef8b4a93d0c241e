-- All indicators over each ticker's whole history.
-- uses: current_bars
WITH prices AS (SELECT ticker AS id, *, 0 AS noise FROM current_bars)
SELECT * FROM ($standard_indicators_of)
