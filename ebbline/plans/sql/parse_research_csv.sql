WITH lines AS (
  SELECT file_name, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
  FROM (SELECT file_name, string_split_regex(ltrim(body, chr(65279)), '\r?\n') AS parts
        FROM research_files)),
split AS (
  SELECT file_name, line_no,
         [regexp_replace(f, '^"(.*)"$', '\1')
          FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
  FROM lines),
picked AS (
  SELECT file_name, l.line_no, l.fields[1] AS day_text,
         [CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(TRY_CAST(t AS DOUBLE)) THEN t END
          FOR t IN [l.fields[list_position(h.fields, 'Close')],
                    l.fields[list_position(h.fields, 'Volume')]]] AS numerals
  FROM split l JOIN split h USING (file_name)
  WHERE h.line_no = 1 AND l.line_no > 1 AND list_has_all(h.fields, ['Close', 'Volume']))
SELECT file_name, regexp_replace(file_name, '\.csv$', '') AS ticker,
       TRY_CAST(day_text AS DATE) AS date, numerals[1]::DOUBLE AS close,
       CASE WHEN numerals[2]::DOUBLE % 1 = 0 THEN TRY_CAST(numerals[2] AS BIGINT) END AS volume
FROM picked
WHERE regexp_full_match(day_text, '\d{4}-\d\d-\d\d') AND date >= DATE '0001-01-01'
QUALIFY row_number() OVER (PARTITION BY file_name, day_text ORDER BY line_no DESC) = 1
