"""DuckDB reference implementations of the corpus queries that can be expressed in plain SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_BARE_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

EXACT_COPIES_SQL = f"""
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
           sha256(lowered) AS text_sha256
    FROM (SELECT doc_id, {_LOWERED} AS lowered FROM documents) WINDOW same AS (PARTITION BY lowered)"""

NEAR_COPIES_SQL = f"""
    WITH RECURSIVE
    places AS (
        SELECT doc_id, words, unnest(range(1, greatest(len(words) - 2, 2))) AS place
        FROM (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents) WHERE len(words) > 0),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, array_to_string(words[place:place + 3], ' ') AS shingle FROM places),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
    SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept, count(*) AS group_size
    FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n"""

# DuckDB has no CRC-32 function, so the documents table must include a precomputed held_out column.
UNIGRAM_SCORES_SQL = f"""
    WITH tokens AS (SELECT doc_id, held_out, unnest(list_append({_SPACED_WORDS}, ' ')) AS token FROM documents),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
           (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
           sum(log10((coalesce(c, 0) + 0.1)
                     / (SELECT coalesce(sum(c), 0) + 0.1 * (count(*) + 1) FROM counts))) AS base_score
    FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out"""

BENCHMARK_OVERLAP_SQL = f"""
    WITH docs AS (SELECT doc_id, {_BARE_WORDS} AS words FROM documents),
    items AS (SELECT item_id, {_BARE_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
    windows AS (
        SELECT item_id, size, array_to_string(words[place:place + size - 1], ' ') AS passage
        FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM items WHERE size > 0)),
    passages AS (
        SELECT doc_id, place, size, array_to_string(words[place:place + size - 1], ' ') AS passage
        FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place
              FROM docs, (SELECT DISTINCT size FROM windows))),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
        FROM passages JOIN windows USING (size, passage))
    SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           count(word) > 0 AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""
