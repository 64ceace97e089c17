"""Brute-force DuckDB reference queries for validating corpus job results on small tables."""

from factorframe.llm.quality_rules import STOP_WORDS

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_STOP_WORDS = ", ".join(f"'{word}', '{word.capitalize()}'" for word in STOP_WORDS)

MINHASH_DEDUP = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([concat_ws(' ', w[1], w[2], w[3])
        FOR w IN list_zip(words, words[2:], words[3:])[:greatest(len(words) - 2, 1)]]) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlaps_found AS (
    SELECT a.doc_id AS node, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT node, other FROM overlaps_found JOIN sizes a ON a.doc_id = node JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT other, origin FROM reached JOIN links ON doc_id = node
)
SELECT doc_id, n AS n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

EMBEDDING_DEDUP = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id AS node, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id != b.vec_id AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.93 END
), reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT other, origin FROM reached JOIN links ON vec_id = node
)
SELECT vec_id, (SELECT count(*) FROM links WHERE node = vec_id) AS n_links, min(origin) AS component_id,
    vec_id = min(origin) AS kept
FROM reached GROUP BY vec_id
"""

QUALITY_RULES = rf"""
WITH split AS MATERIALIZED (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY doc_id
), judged AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        concat_ws(',',
            CASE WHEN n_words NOT BETWEEN 50 AND 100000 THEN 'length' END,
            CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 10 * n_words THEN 'word_length' END,
            CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
            CASE WHEN 50 * len([w FOR w IN words IF w IN ({_STOP_WORDS})]) < n_words THEN 'stop_words' END,
            CASE WHEN 2 * n_dup_lines > len(lines) THEN 'repeated_lines' END,
            CASE WHEN 10 * len([l FOR l IN lines IF regexp_matches(l, '^[\x20\x09]*[-*•‣◦] ')]) > 9 * len(lines)
                THEN 'bullet_lines' END,
            CASE WHEN 10 * len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[\x20\x09-\x0D]*$')]) > 3 * len(lines)
                THEN 'ellipsis_lines' END
        ) AS failed_rules
    FROM split LEFT JOIN covered USING (doc_id)
)
SELECT * EXCLUDE (failed_rules), NOT base_failed AND failed_rules = '' AS kept, failed_rules FROM judged
"""
