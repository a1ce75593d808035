SELECT from_account_key AS account_key, max(n_out_24h) AS peak FROM trailing_counts GROUP BY ALL
