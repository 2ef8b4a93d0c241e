-- uses: current_bars
WITH bars AS (SELECT * FROM current_bars)
SELECT * FROM ($chaikin_of)
