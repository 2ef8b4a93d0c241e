-- The signal history of the feed, with its latest and its alerting bars marked.
-- uses: screened_bars
WITH lookbacks AS (SELECT ticker AS id, * FROM screened_bars)
SELECT * FROM ($history_of)
