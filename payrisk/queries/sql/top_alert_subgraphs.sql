WITH near AS (
    SELECT DISTINCT risk_rank AS centre_rank, account_key AS centre_key,
        unnest([account_key, counterparty]) AS member
    FROM account_risk JOIN first_contacts USING (account_key)
    WHERE risk_rank <= $ranked_list_size
)
SELECT centre_rank, centre_key, from_account_key, to_account_key, n_txns, usd_paid,
    (SELECT risk_score FROM account_risk WHERE account_key = from_account_key) AS from_score,
    (SELECT risk_score FROM account_risk WHERE account_key = to_account_key) AS to_score
FROM near JOIN account_pairs ON from_account_key = member
WHERE (centre_rank, to_account_key) IN (SELECT (n.centre_rank, n.member) FROM near n)
