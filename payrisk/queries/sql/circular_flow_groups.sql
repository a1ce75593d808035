WITH RECURSIVE reach(origin, target) AS (
    SELECT from_account_key, to_account_key FROM account_pairs
    UNION SELECT origin, to_account_key FROM reach JOIN account_pairs ON from_account_key = target
)
SELECT origin AS account_key, min(target) AS group_key, count(*) AS n_accounts
FROM (FROM reach INTERSECT SELECT target, origin FROM reach)
GROUP BY ALL
