"""Reference DuckDB SQL implementations of selected corpus jobs, used by tests to verify results."""

REPEATED_WORD_RUNS = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, count(*) OVER ahead AS width, sha256(string_agg(word, ' ') OVER ahead) AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, width = 50 AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeated
    FROM windows
), kept AS (
    SELECT * FROM judged
    QUALIFY NOT bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
), rests AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN rests USING (doc_id)
"""

BENCHMARK_SEARCH = r"""
WITH terms AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), counts AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n,
        count(*) OVER (PARTITION BY term) AS df, sum(count(*)) OVER () AS n_terms,
        count(DISTINCT doc_id) OVER () AS n_docs
    FROM terms WHERE doc_id IS NOT NULL GROUP BY doc_id, term
), scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * n_docs // n_terms)))
    )::BIGINT AS score
    FROM counts JOIN (SELECT DISTINCT item_id, term FROM terms WHERE doc_id IS NULL) USING (term)
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY -score, doc_id)::INTEGER AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
