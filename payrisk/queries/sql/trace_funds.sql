WITH RECURSIVE chain(account_key, hops, arrived) AS (
    SELECT account_key, 0, '-infinity'::TIMESTAMP FROM account_risk WHERE risk_rank <= 10
    UNION ALL
    SELECT to_account_key, hops + 1, min(txn_ts)
    FROM chain JOIN payment_edges ON from_account_key = account_key AND txn_ts > arrived
    GROUP BY ALL
)
SELECT account_key, min(arrived) AS first_reached_ts, min(hops) AS min_hops
FROM chain
GROUP BY ALL
HAVING min(hops) > 0
