-- uses: parse_research_csv, current_bars
WITH feed_spans AS (
  SELECT ticker, min(date) AS feed_first, max(date) AS feed_last FROM current_bars GROUP BY ticker),
files AS (
  SELECT file_name, ticker, min(date) AS file_first, max(date) AS file_last,
         count(*) AS file_dates, count(record_id) AS shared_dates,
         count(*) FILTER (record_id IS NULL AND date BETWEEN feed_first AND feed_last) AS absent,
         count(*) FILTER (abs(f.close - b.close) > 1e-9) AS mismatches,
         max(abs(f.close - b.close)) AS max_difference
  FROM parse_research_csv f
  LEFT JOIN current_bars b USING (ticker, date) LEFT JOIN feed_spans USING (ticker)
  GROUP BY file_name, ticker)
SELECT file_name, ticker, file_dates, shared_dates, absent AS missing_in_feed,
       (SELECT count(*) FROM current_bars b
        WHERE b.ticker = files.ticker AND b.date BETWEEN file_first AND file_last)
         - shared_dates AS missing_in_file,
       mismatches, max_difference
FROM files
