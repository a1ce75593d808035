SELECT min(txn_id) AS first_txn_id, max(txn_id) AS last_txn_id, count(*) AS n_payments, txn_ts,
    from_account_key, to_account_key, amount_paid, payment_currency, amount_received,
    receiving_currency, payment_format
FROM stage_payments
GROUP BY ALL
HAVING count(*) > 1
