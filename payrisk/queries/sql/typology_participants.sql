SELECT DISTINCT coalesce(attempt_id, -1) AS attempt_id,
    coalesce(typology, 'NOT CLASSIFIED') AS typology,
    unnest([from_account_key, to_account_key]) AS account_key
FROM attempt_payments
FULL JOIN (FROM payment_edges WHERE is_laundering = 1)
    USING (txn_id, from_account_key, to_account_key)
