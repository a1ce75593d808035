SELECT account_key, coalesce(sent.n, 0) AS n_txns_out, coalesce(received.n, 0) AS n_txns_in,
    coalesce(sent.usd, 0) AS usd_out, coalesce(received.usd, 0) AS usd_in,
    (sent.illicit OR received.illicit) IS TRUE AS is_laundering_account
FROM (
    SELECT from_account_key, count(*), fsum(amount_paid_usd), bool_or(is_laundering = 1)
    FROM payment_edges GROUP BY ALL
) sent(account_key, n, usd, illicit)
FULL JOIN (
    SELECT to_account_key, count(*), fsum(amount_received_usd), bool_or(is_laundering = 1)
    FROM payment_edges GROUP BY ALL
) received(account_key, n, usd, illicit) USING (account_key)
