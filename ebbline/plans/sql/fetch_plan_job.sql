-- uses: current_bars, load_universe
WITH days AS (
  SELECT date, row_number() OVER (ORDER BY date) AS n, date = max(date) OVER () AS is_last
  FROM (SELECT date FROM current_bars WHERE date BETWEEN DATE '2024-06-30' AND DATE '2025-06-30'
        GROUP BY date QUALIFY 2 * count(*) >= max(count(*)) OVER ())),
wanting AS (
  SELECT symbol, d.date, is_last, b.ticker IS NULL AS is_missing,
         n - row_number() OVER (PARTITION BY symbol ORDER BY n) AS run
  FROM load_universe
  LEFT JOIN (SELECT ticker AS symbol, min(date) AS first FROM current_bars GROUP BY 1) USING (symbol)
  JOIN days d ON d.date >= coalesce(first, d.date)
  LEFT JOIN current_bars b ON b.ticker = symbol AND b.date = d.date
  WHERE eligible AND (close IS NULL OR volume IS NULL))
SELECT symbol AS ticker, min(date) AS start_date, max(date) AS end_date,
       count(*) FILTER (is_missing) AS missing_days, count(*) FILTER (NOT is_missing) AS blank_days,
       bool_or(is_last) AS is_open
FROM wanting GROUP BY symbol, run
