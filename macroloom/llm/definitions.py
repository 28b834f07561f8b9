"""What some queries return, stated once more as DuckDB SQL. The tests compare the two."""

CROSS_SITE_LINES_SQL = """
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM (
        SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
        FROM split
    )
), widespread AS (
    SELECT trimmed, true AS goes FROM (SELECT DISTINCT trimmed, source FROM lines)
    WHERE trimmed <> '' GROUP BY trimmed HAVING count(*) >= 5
), cleaned AS (
    SELECT doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (goes IS NULL), '') AS text,
        count(*) AS n_lines, count(goes) AS n_removed
    FROM lines LEFT JOIN widespread USING (trimmed) GROUP BY doc_id
)
SELECT doc_id, text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM split LEFT JOIN cleaned USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER next_words AS shingle
    FROM numbered
    WINDOW next_words AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    )
    QUALIFY count(*) OVER next_words = least(n, 4)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n_shared
        FROM shingles AS x JOIN shingles AS y USING (shingle) GROUP BY a, b
    )
    JOIN sizes AS x ON x.doc_id = a JOIN sizes AS y ON y.doc_id = b
    WHERE a <> b AND 100 * n_shared >= 85 * (x.n_shingles + y.n_shingles - n_shared)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id,
    (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
