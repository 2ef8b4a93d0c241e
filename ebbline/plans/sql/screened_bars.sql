-- The bars of eligible symbols within the lookback.
-- uses: current_bars, load_universe
SELECT * FROM current_bars
WHERE date BETWEEN DATE '2024-06-30' AND DATE '2025-06-30'
  AND ticker IN (SELECT symbol FROM load_universe WHERE eligible)
