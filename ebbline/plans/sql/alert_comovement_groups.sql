-- uses: alerted_history_export, ticker_industries
WITH RECURSIVE gains AS (
  SELECT ticker, industry, date, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS earlier,
         CASE WHEN close > 0 AND earlier > 0 THEN close / earlier - 1 END AS gain
  FROM alerted_history_export JOIN ticker_industries USING (ticker)),
pairs AS (
  SELECT a.ticker, b.ticker AS partner
  FROM gains a JOIN gains b USING (industry, date)
  WHERE a.ticker <> b.ticker AND a.gain IS NOT NULL AND b.gain IS NOT NULL
  GROUP BY a.ticker, b.ticker
  HAVING count(*) >= 60 AND isfinite(corr(a.gain, b.gain)) AND corr(a.gain, b.gain) > 0.5),
reached AS (
  SELECT ticker, industry, ticker AS member FROM gains
  UNION
  SELECT r.ticker, industry, partner FROM reached r JOIN pairs p ON p.ticker = member)
SELECT ticker, industry, (SELECT count(*) FROM pairs p WHERE p.ticker = reached.ticker) AS links,
       min(member) AS group_ticker, count(*) AS group_size
FROM reached GROUP BY ticker, industry
