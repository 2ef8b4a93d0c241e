"""DuckDB SQL reference implementations of selected corpus queries, used to verify them in tests."""

from string import ascii_lowercase, ascii_uppercase

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

COLLOCATIONS_SQL = rf"""
WITH pieces AS (
  SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
  FROM (SELECT coalesce(lang, 'und') AS lang,
               unnest(string_split_regex({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)),
counts AS MATERIALIZED (
  SELECT lang, size, phrase, count(*) AS f
  FROM (SELECT lang, size, unnest([array_to_string(words[i : i + size - 1], ' ')
                                   FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM pieces, (VALUES (1), (2), (3)) AS sizes(size))
  GROUP BY ALL),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang),
candidates AS MATERIALIZED (
  SELECT lang, size, phrase, string_split(phrase, ' ') AS words, f AS a
  FROM counts WHERE size > 1 AND f >= 10),
inner_phrases AS (
  SELECT lang, a, unnest([words[1:2], words[2:3]]) AS words FROM candidates WHERE size = 3),
cuts AS (
  SELECT *, unnest(range(1, size)) AS k FROM candidates c
  WHERE NOT EXISTS (FROM inner_phrases i
                    WHERE i.lang = c.lang AND i.words = c.words AND 100 * i.a >= 50 * c.a)),
scored AS (
  SELECT c.lang, c.phrase, a, x.f AS l, y.f AS r,
         (1000000::HUGEINT * a * a // (x.f::HUGEINT * y.f))::BIGINT AS score
  FROM cuts c
  JOIN counts x ON x.lang = c.lang AND x.phrase = array_to_string(words[:k], ' ')
  JOIN counts y ON y.lang = c.lang AND y.phrase = array_to_string(words[k + 1:], ' ')
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
"""

_TERMS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS MATERIALIZED (SELECT doc_id, {_TERMS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_TERMS_SQL} AS words FROM benchmark),
windows AS MATERIALIZED (
  SELECT item_id, least(len(words), 10) AS size,
         unnest([array_to_string(words[i : i + 9], ' ')
                 FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
  FROM items WHERE len(words) > 0),
stretches AS (
  SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS start,
         unnest([array_to_string(words[i : i + size - 1], ' ')
                 FOR i IN range(1, len(words) - size + 2)]) AS phrase
  FROM texts, (SELECT DISTINCT size FROM windows)),
hits AS (
  SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
         string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
  FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
        FROM stretches JOIN windows USING (size, phrase))
  GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
