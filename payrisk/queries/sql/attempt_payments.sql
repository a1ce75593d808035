SELECT file_line, txn_id, attempt_id, typology, typology_detail, from_account_key, to_account_key
FROM (SELECT * EXCLUDE (is_laundering) FROM stage_attempts)
NATURAL JOIN stage_payments
