-- The responses that are a complete JSON array of objects, with those objects.
WITH arrays AS (
  SELECT payload_id, ticker,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY'
              THEN json_extract(body, '$[*]') END END AS elements
  FROM price_payloads)
SELECT * FROM arrays WHERE len([e FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements)
