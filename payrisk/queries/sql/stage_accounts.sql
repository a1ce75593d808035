SELECT format('{}_{}', bank, account_number) AS account_key, bank AS bank_id,
    nullif(first(bank_name ORDER BY line_no), '') AS bank_name, account_number,
    nullif(first(entity_id ORDER BY line_no), '') AS entity_id,
    nullif(first(entity_name ORDER BY line_no), '') AS entity_name, count(*) AS n_lines
FROM (SELECT *, try_cast(bank_id AS BIGINT) AS bank FROM valid_account_lines)
GROUP BY bank, account_number
