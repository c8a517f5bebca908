"""DuckDB SQL reference implementations for a subset of ``queries``. Not designed to scale."""

_WORDS = r"regexp_extract_all(ifnull({}, ''), '[^\x20\x09-\x0D]+')"
_FOLDED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, {_WORDS.format(_FOLDED)} AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS size
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w,
                                      lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(size - 5, 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id
FROM reached JOIN sizes USING (doc_id)
GROUP BY ALL
"""

# The subset of ``quality_verdicts`` that is computed exactly, without estimation.
QUALITY_STATISTICS_SQL = rf"""
WITH worded AS (
    SELECT doc_id, ifnull(text, '') AS body, {_WORDS.format("text")} AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY triple IS NOT NULL
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1), range(3) t(step)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       ifnull(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN repeated USING (doc_id)
"""
