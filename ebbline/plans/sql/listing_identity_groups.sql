WITH RECURSIVE codes AS (
  SELECT DISTINCT * FROM (SELECT listing_id, unnest([symbol, ticker]) AS code FROM listings)
  WHERE code <> ''),
reached AS (
  SELECT listing_id, listing_id AS member FROM listings
  UNION
  SELECT r.listing_id, b.listing_id
  FROM reached r JOIN codes a ON a.listing_id = member JOIN codes b USING (code))
SELECT r.listing_id, min(member) AS group_id, count(DISTINCT member) AS group_rows,
       count(DISTINCT code) AS group_codes
FROM reached r LEFT JOIN codes c ON c.listing_id = member
GROUP BY r.listing_id
