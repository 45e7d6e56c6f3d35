"""Brute-force DuckDB versions of the corpus reports expressible in SQL. Assumes unique ids."""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 4, least(len(words), 1))),
        lambda i: array_to_string(words[i + 1:i + 5], ' '))) AS shingles
    FROM split),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets"""

BOILERPLATE_REMOVAL = """
WITH split AS (
    SELECT doc_id, source, text, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
numbered AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM split),
lines AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM numbered),
widespread AS (
    SELECT bare FROM lines WHERE bare <> '' GROUP BY bare HAVING count(DISTINCT source) >= 10),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY line_no) AS rest
    FROM lines ANTI JOIN widespread USING (bare) GROUP BY doc_id)
SELECT doc_id, CASE WHEN text <> '' THEN len(parts) ELSE 0 END AS n_lines,
    len(parts) - coalesce(n_kept, 0) AS n_removed,
    CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text
FROM split LEFT JOIN kept USING (doc_id)"""
