-- Every pair as seen from each of its ends.
SELECT unnest(['fan_out', 'fan_in']) AS detector,
    unnest([from_account_key, to_account_key]) AS account_key,
    unnest([to_account_key, from_account_key]) AS counterparty, first_ts
FROM account_pairs
