WITH held AS (
    SELECT account_key, evidence_class, count(*) AS n
    FROM evidence_items
    GROUP BY account_key, ROLLUP (evidence_class)
)
SELECT evidence_class, sum(n)::BIGINT AS n_rows, count(*) AS n_accounts, median(n) AS median_rows,
    max(n) AS max_rows
FROM held WHERE evidence_class IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'all', coalesce(sum(n), 0)::BIGINT, count(*), median(n), max(n)
FROM held WHERE evidence_class IS NULL
