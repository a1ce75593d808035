-- For every minute in which an account sent, how many payments it sent in the window up to it.
WITH sent AS (SELECT from_account_key, txn_ts, count(*) AS n FROM payment_edges GROUP BY ALL)
SELECT from_account_key, this.txn_ts, sum(other.n)::BIGINT AS n_out_24h
FROM sent this JOIN sent other USING (from_account_key)
WHERE other.txn_ts BETWEEN this.txn_ts - to_hours($velocity_window_hours) AND this.txn_ts
GROUP BY ALL
