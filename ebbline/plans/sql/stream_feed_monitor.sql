-- uses: typed_feed
SELECT fetched_at::DATE AS fetch_date, hour(fetched_at)::INTEGER AS fetch_hour, count(*) AS records,
       count(*) FILTER (date IS NULL) AS bad_dates,
       count(*) FILTER (close IS NULL) AS missing_closes,
       count(*) FILTER (fetched_at::DATE > date) AS late_records,
       max(fetched_at::DATE - date)::INTEGER AS max_delay_days
FROM (SELECT DISTINCT * FROM typed_feed)
GROUP BY fetch_date, fetch_hour
