SELECT * FROM raw_accounts WHERE regexp_full_match(bank_id, '[0-9]{1,18}') AND account_number <> ''
