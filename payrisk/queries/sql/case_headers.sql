-- The case files without their freely worded text.
SELECT account_key, format('case_{}.md', regexp_replace(account_key, '[^\w.-]', '_', 'g')) AS file_name,
    risk_rank, count(*) OVER () AS n_alerts, risk_score,
    coalesce(bank_name, 'unknown') AS bank_name, coalesce(entity_name, 'unknown') AS entity_name,
    n_items_shown, n_items - n_items_shown AS n_items_more
FROM (
    SELECT account_key, sum(n)::BIGINT AS n_items,
        sum(least(n, $case_items_shown))::BIGINT AS n_items_shown
    FROM (SELECT account_key, evidence_type, count(event_ts) AS n FROM evidence_items GROUP BY ALL)
    GROUP BY ALL
)
JOIN alerts USING (account_key)
LEFT JOIN stage_accounts USING (account_key)
