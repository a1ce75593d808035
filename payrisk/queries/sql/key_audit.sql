WITH mention AS (
    SELECT unnest(['sender', 'receiver']) AS side, unnest([from_bank, to_bank]) AS bank,
        unnest([from_acct, to_acct]) AS number
    FROM judged_payments
    WHERE is_valid
    UNION SELECT 'listed', bank_id, account_number FROM valid_account_lines
), styled AS (
    SELECT side, unnest(['text', 'integer', 'number_only']) AS key_style, number,
        unnest([bank, ltrim(bank, '0'), '']) AS bank_part,
        unnest([bank, bank, ltrim(bank, '0')]) AS finer_part
    FROM mention
), keyed AS (
    SELECT side, key_style, count(DISTINCT finer_part) AS n_finer,
        bool_or(side = 'listed') OVER (PARTITION BY key_style, bank_part, number) AS listed
    FROM styled
    GROUP BY side, key_style, bank_part, number
)
SELECT side, key_style, count(n_finer) AS n_keys, count(*) FILTER (listed) AS n_matched,
    n_matched / nullif(n_keys, 0) AS match_rate, count(*) FILTER (n_finer > 1) AS n_merged
FROM (
    FROM (VALUES ('sender'), ('receiver')) sides(side),
        (VALUES ('text'), ('integer'), ('number_only')) styles(key_style)
)
LEFT JOIN keyed USING (side, key_style)
GROUP BY side, key_style
