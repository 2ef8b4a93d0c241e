-- uses: forward_returns
WITH observed AS (
  SELECT industry, gain AS y, rsi / 100 AS u, macd_hist / close AS v
  FROM forward_returns WHERE horizon = 1 AND gain IS NOT NULL AND rsi IS NOT NULL),
moments AS (
  SELECT industry, count(*) AS observations, avg(y) AS mean_y, avg(u) AS mean_u, avg(v) AS mean_v,
         var_pop(u) AS uu, var_pop(v) AS vv, var_pop(y) AS yy,
         covar_pop(u, v) AS uv, covar_pop(u, y) AS uy, covar_pop(v, y) AS vy,
         CASE WHEN observations >= 30 AND least(uu, vv) > 1e-24 AND uv * uv < (1 - 1e-12) * uu * vv
              THEN uu * vv - uv * uv END AS determinant,
         (uy * vv - vy * uv) / determinant AS rsi_weight,
         (vy * uu - uy * uv) / determinant AS hist_weight
  FROM observed GROUP BY industry)
SELECT industry, observations, mean_y - rsi_weight * mean_u - hist_weight * mean_v AS intercept,
       rsi_weight, hist_weight, (rsi_weight * uy + hist_weight * vy) / nullif(yy, 0) AS r_squared
FROM moments
