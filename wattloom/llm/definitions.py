"""DuckDB reference implementations of selected queries, written for clarity rather than speed."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = """
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS text, coalesce(text, '') AS given
    FROM documents"""

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(normal) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal
      FROM documents)
WINDOW equal AS (PARTITION BY normal)
"""

SHARED_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(given, chr(10))) AS line,
           generate_subscripts(string_split(given, chr(10)), 1) AS place,
           regexp_replace(unnest(string_split(text, chr(10))),
                          '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM ({_LOWERCASE_SQL})
), keys AS (
    SELECT key, key != '' AND count(DISTINCT doc_id) >= 10 AS dropped FROM lines GROUP BY key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM lines JOIN keys USING (key) GROUP BY doc_id
"""

REPEATED_SPANS_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, {_WORDS_SQL} AS list FROM documents)
), windows AS (
    SELECT *, count(*) OVER ahead = 35 AS is_whole, md5(string_agg(word, ' ') OVER ahead) AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM (SELECT *, is_whole AND count(*) OVER (PARTITION BY content) > 1 AS repeats FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_sort(list_distinct(
        [array_to_string(list[n:n + 4], ' ') FOR n IN range(1, greatest(len(list) - 4, 1) + 1)
         IF len(list) > 0])) AS shingles
    FROM (SELECT doc_id, {_WORDS_SQL} AS list FROM ({_LOWERCASE_SQL}))
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other, 2 * count(*) = a.size + b.size AS is_equal
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
       coalesce((SELECT min(other) FROM links WHERE one = doc_id AND is_equal), doc_id) AS class_id
FROM sets
"""
