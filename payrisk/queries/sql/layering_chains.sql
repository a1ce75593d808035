WITH RECURSIVE handed_on AS MATERIALIZED (
    SELECT earlier.txn_id AS earlier_id, earlier.from_account_key AS sender, later.txn_id AS later_id
    FROM payment_edges earlier JOIN payment_edges later
        ON later.from_account_key = earlier.to_account_key
    WHERE date_diff('minute', earlier.txn_ts, later.txn_ts)
            BETWEEN 1 AND 60 * $pass_through_window_hours
        AND earlier.amount_received_usd >= $pass_through_min_inflow_usd
        AND round(later.amount_paid_usd / earlier.amount_received_usd, 9)
            BETWEEN 1 - $pass_through_max_retention AND 1 + $pass_through_max_retention
), chain(txn_id, n_hops, origin_txn_id, origin_account_key) AS (
    SELECT later_id, 2, earlier_id, sender FROM handed_on
    UNION
    SELECT later_id, n_hops + 1, origin_txn_id, origin_account_key
    FROM chain JOIN handed_on ON earlier_id = txn_id
)
SELECT txn_id, txn_ts, from_account_key, to_account_key, n_hops, origin_txn_id, origin_account_key
FROM chain JOIN payment_edges USING (txn_id)
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY n_hops DESC, origin_txn_id) = 1
