WITH part AS (
    FROM payment_edges
    WHERE $structuring_floor_usd <= amount_paid_usd AND amount_paid_usd < $reporting_threshold_usd
)
SELECT this.txn_id, from_account_key, this.txn_ts,
    count(*) AS n_txns_24h, fsum(other.amount_paid_usd) AS usd_24h
FROM part this JOIN part other USING (from_account_key)
WHERE date_diff('minute', other.txn_ts, this.txn_ts) BETWEEN 0 AND 60 * $structuring_window_hours
GROUP BY ALL
HAVING count(*) >= $structuring_min_payments AND usd_24h > $reporting_threshold_usd
