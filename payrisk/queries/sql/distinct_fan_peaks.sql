WITH contact AS (
    SELECT DISTINCT unnest(['out', 'in']) AS direction, txn_ts,
        unnest([from_account_key, to_account_key]) AS account_key,
        unnest([to_account_key, from_account_key]) AS counterparty
    FROM payment_edges
), counted AS (
    SELECT *, count(DISTINCT counterparty) OVER (
        PARTITION BY account_key, direction ORDER BY txn_ts
        RANGE to_hours($graph_window_hours) PRECEDING
    ) AS n
    FROM contact
)
SELECT account_key, direction, max(n) AS peak_counterparties,
    first(txn_ts ORDER BY n DESC, txn_ts) AS peak_ts
FROM counted
GROUP BY ALL
HAVING max(n) >= $fan_k
