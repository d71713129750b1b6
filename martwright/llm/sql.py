"""Brute-force DuckDB reference queries, without indexes, for the corpus operators that can be expressed in SQL."""

from __future__ import annotations

_WORD = r"[^\x20\x09-\x0D]+"

# Enumerates every 50-word window and finds the smallest doc_id that contains it.
DEDUPLICATED_SUBSTRINGS = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(text, '{_WORD}') AS words FROM documents),
placed AS (
    SELECT row_no, doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts),
windows AS (
    SELECT *, if(place + 49 <= size, string_agg(word, ' ') OVER onward, NULL) AS content
    FROM placed WINDOW onward AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
judged AS (
    SELECT row_no, place, word,
           (content IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY content)) IS TRUE AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (row_no) GROUP BY row_no, doc_id"""

# Computes the Hamming distance between the sign bits of each query vector and every vector in the table.
HAMMING_NEAREST_NEIGHBOURS = """
WITH signs AS (
    SELECT vec_id, array_to_string([if(x > 0 AND NOT isnan(x), '1', '0') FOR x IN embedding], '') AS bits
    FROM embeddings WHERE vec_id IS NOT NULL AND len(embedding) > 0),
codes AS (SELECT DISTINCT vec_id, rpad(bits, ((length(bits) + 7) // 8 * 8)::INT, '0') AS code FROM signs),
compared AS (
    SELECT asked.vec_id AS query_id, asked.code, found.vec_id, hamming(asked.code, found.code)::INT AS distance
    FROM codes asked JOIN codes found ON length(asked.code) = length(found.code) WHERE asked.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id, code ORDER BY distance, vec_id)::INT AS rank,
       vec_id, distance
FROM compared QUALIFY rank <= 10"""

# Assumes unique ids. Two lines have edit distance 1 if their common prefix and suffix cover all but one character of
# the longer line. The prefix or the suffix must then cover half of it, which serves as a cheap prefilter.
DEDUPLICATED_LINES = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
firsts AS (
    SELECT line, length(line) AS size, min((doc_id, line_no)) AS place
    FROM lines WHERE regexp_matches(line, '{_WORD}') GROUP BY line),
alike AS MATERIALIZED (
    SELECT later.line, earlier.line AS other, greatest(later.size, earlier.size) - 1 AS common
    FROM (SELECT *, size + unnest([-1, 0, 1]) AS other_size FROM firsts) later
    JOIN firsts earlier ON earlier.size = later.other_size AND earlier.place < later.place
    WHERE left(later.line, common // 2) = left(other, common // 2)
       OR right(later.line, common // 2) = right(other, common // 2)),
near AS (
    SELECT line FROM (SELECT *, unnest(range(common + 1)) AS head FROM alike)
    WHERE left(line, head) = left(other, head) AND right(line, common - head) = right(other, common - head)),
kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY line_no) AS rest
    FROM lines LEFT JOIN firsts USING (line)
    WHERE size IS NULL OR place = (doc_id, line_no) AND line NOT IN (FROM near) GROUP BY doc_id),
cleaned AS (
    SELECT documents.* REPLACE (if(text IS NULL, NULL, coalesce(rest, '')) AS text)
    FROM documents LEFT JOIN kept USING (doc_id))
SELECT * REPLACE (length(text) AS n_chars) FROM cleaned"""
