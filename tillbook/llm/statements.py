"""Brute-force DuckDB reference implementations, used to test the queries expressible in SQL."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT doc_id, len(words) AS size, unnest(words) AS word,
              unnest(range(len(words))) AS start FROM worded)
    QUALIFY start = 0 OR start + 5 <= size
), sets AS (
    SELECT doc_id, list_distinct(list(shingle)) AS shingles
    FROM documents LEFT JOIN windows USING (doc_id) GROUP BY doc_id
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1) USING (doc_id)
"""

QUALITY_LEDGER_SQL = r"""
WITH pieces AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(content, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT row_id, start, string_agg(word, ' ') OVER (
        PARTITION BY row_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS phrase
    FROM (SELECT row_id, len(words) AS size, unnest(words) AS word,
              unnest(range(len(words))) AS start FROM pieces)
    QUALIFY start + 5 <= size
), repeated AS (
    SELECT row_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place) AS n_covered
    FROM (SELECT row_id, unnest(range(start, start + 5)) AS place FROM repeated) GROUP BY row_id
), measured AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(list_filter(lines,
            lambda line: regexp_matches(line, '[.!?…。！？][ \t\r"'')”’»]*$'))) AS n_sentence_lines,
        length(regexp_replace(content, '\PL', '', 'g')) AS n_letters,
        len(regexp_extract_all(content, '\p{Lu}')) AS n_capitals,
        len(list_filter(list_zip(words, words[2:]), lambda pair: pair[1] = pair[2])) AS n_stutters
    FROM pieces LEFT JOIN covered USING (row_id)
), ledger AS (
    SELECT *, (
        if(n_words < 10, 1, 0)
        + if(100 * n_repeat_words > 20 * n_words, 2, 0)
        + if(100 * n_symbols > 10 * n_words, 4, 0)
        + if(100 * n_dup_lines > 50 * n_lines, 8, 0)
        + if(100 * n_stutters > 30 * n_words, 16, 0)
        + if(100 * n_letters < 40 * word_chars, 32, 0)
        + if(100 * n_capitals > 60 * n_letters, 64, 0)
        + if(word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 128, 0)
        + if(100 * n_sentence_lines < 30 * n_lines, 256, 0)
        + if(n_words < 50, 512, 0))::BIGINT AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failures & 3 != 0 AS base_failed,
    failures & 63 = 0 AND bit_count(failures & 448) <= 1 AS kept,
    2 AS policy_version, n_lines, n_sentence_lines, n_letters, n_capitals, n_stutters, failures
FROM ledger
"""
