WITH hop AS (
    SELECT DISTINCT account_a, account_b, account_c, from_account_key, to_account_key, txn_ts
    FROM (
        SELECT *, unnest([account_a, account_b, account_c]) AS from_account_key,
            unnest([account_b, account_c, account_a]) AS to_account_key
        FROM cycle_3
    )
    JOIN payment_edges USING (from_account_key, to_account_key)
), lap AS (
    SELECT account_a, account_b, account_c, min(three.txn_ts) AS first_closed_ts
    FROM hop one
    JOIN hop two USING (account_a, account_b, account_c)
    JOIN hop three USING (account_a, account_b, account_c)
    WHERE two.from_account_key = one.to_account_key AND three.from_account_key = two.to_account_key
        AND two.txn_ts BETWEEN one.txn_ts AND three.txn_ts
        AND date_diff('minute', one.txn_ts, three.txn_ts) <= 60 * $graph_window_hours
    GROUP BY ALL
)
SELECT account_a, account_b, account_c, first_closed_ts IS NOT NULL AS is_confirmed, first_closed_ts
FROM cycle_3 LEFT JOIN lap USING (account_a, account_b, account_c)
