"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_SPACED_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_LEAD_WORDS = [f"lead(word, {offset}) OVER onward" for offset in range(10)]
_FIVE_WORDS = f"concat_ws(' ', {', '.join(_LEAD_WORDS[:5])})"
_TEN_WORDS = f"concat_ws(' ', {', '.join(_LEAD_WORDS)})"

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE
docs AS MATERIALIZED (SELECT row_number() OVER () AS row, doc_id, {_SPACED_WORDS} AS words FROM documents),
placed AS (SELECT row, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
shingles AS (
    SELECT DISTINCT row, {_FIVE_WORDS} AS shingle
    FROM placed WINDOW onward AS (PARTITION BY row ORDER BY place) QUALIFY place <= greatest(n_words - 4, 1)),
postings AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY row) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.row AS one, b.row AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.row, b.row, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached AS (
    SELECT row, doc_id FROM docs
    UNION
    SELECT other, doc_id FROM reached JOIN links ON row = one),
components AS (SELECT row, min(doc_id) AS component_id FROM reached GROUP BY row)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs JOIN components USING (row) LEFT JOIN (SELECT DISTINCT row, size FROM postings) USING (row)
"""

PAGE_RECORDS = """
WITH payloads AS (SELECT page_id, url, coalesce(html, '') AS payload FROM pages),
judged AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload) AS original,
           strlen(payload) >= 100 AND original IS DISTINCT FROM page_id AS revisits
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(revisits, 'revisit', 'response') AS record_type, if(revisits, original, NULL) AS refers_to,
       replace(replace(trim(coalesce(url, 'about:blank'), ' ' || chr(9)), chr(13), '%0D'), chr(10), '%0A') AS url
FROM judged
"""

BENCHMARK_OVERLAPS = f"""
WITH
docs AS MATERIALIZED (SELECT row_number() OVER () AS row, doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
texts AS (
    SELECT row, NULL AS item_id, words FROM docs
    UNION ALL
    SELECT -row_number() OVER (), item_id::VARCHAR, {_ALPHANUMERIC_WORDS} FROM benchmark),
placed AS (
    SELECT row, item_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts),
phrases AS MATERIALIZED (
    SELECT *, {_TEN_WORDS} || ' ' AS phrase FROM placed WINDOW onward AS (PARTITION BY row ORDER BY place)),
covered AS (
    SELECT doc.row, item.item_id, unnest(range(doc.place, doc.place + least(item.n_words, 10))) AS word
    FROM phrases doc JOIN phrases item ON doc.word = item.word AND starts_with(doc.phrase, item.phrase)
    WHERE doc.row > 0 AND item.row < 0 AND item.place <= greatest(item.n_words - 9, 1)),
hits AS (
    SELECT row, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM covered GROUP BY row)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.row IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits ON docs.row = hits.row
"""
