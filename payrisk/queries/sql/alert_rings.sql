WITH RECURSIVE reach(account_key, member) AS (
    SELECT account_key, account_key FROM alerts
    UNION
    SELECT reach.account_key, counterparty
    FROM reach JOIN first_contacts link ON link.account_key = member
    WHERE counterparty IN (SELECT a.account_key FROM alerts a)
)
SELECT own.account_key, own.risk_rank, arg_min(member, other.risk_rank) AS ring_key,
    count(*) AS n_accounts, sum(other.risk_score)::BIGINT AS ring_score
FROM reach JOIN alerts own USING (account_key) JOIN alerts other ON other.account_key = member
GROUP BY ALL
