"""Brute-force DuckDB reference SQL for the `near_duplicates` and `benchmark_overlap` queries."""

_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE
worded AS (
  SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (
  SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
  FROM worded),
shingles AS (
  SELECT DISTINCT doc_id,
         concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w) AS shingle
  FROM placed
  WINDOW w AS (PARTITION BY doc_id ORDER BY place)
  QUALIFY place = 1 OR place + 2 <= n),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
  SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n
  FROM shingles one JOIN shingles other USING (shingle)
  WHERE one.doc_id <> other.doc_id
  GROUP BY ALL),
links AS (
  SELECT a, b
  FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
  WHERE 100 * shared.n >= 85 * (one.n + other.n - shared.n)),
reach(doc_id, reached) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT doc_id, b FROM reach JOIN links ON a = reached),
components AS (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents JOIN components USING (doc_id) LEFT JOIN sizes USING (doc_id)
"""

_WORDS_EXPR = rf"regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP_SQL = f"""
WITH
worded AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_EXPR} AS words FROM benchmark),
windows AS (
  SELECT item_id, least(len(words), 10) AS width,
         array_to_string(words[place:place + 9], ' ') AS passage
  FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS place FROM items)
  WHERE len(words) > 0),
ahead AS (
  SELECT doc_id, place,
         list(word) OVER (PARTITION BY doc_id ORDER BY place
                          ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
  FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)),
passages AS (
  SELECT doc_id, place, width, array_to_string(words[1:width], ' ') AS passage
  FROM ahead JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)),
hits AS (
  SELECT doc_id, item_id, unnest(range(place, place + width)) AS place
  FROM passages JOIN windows USING (width, passage)),
totals AS (
  SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
         string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
  FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (doc_id)
"""
