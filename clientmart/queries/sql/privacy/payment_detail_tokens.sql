SELECT deposit_id, client_id, sha256(digits) AS card_token,
    lpad(right(digits, 4), length(digits)::INTEGER, '*') AS card_masked
FROM (SELECT *, translate(credit_card, ' -', '') AS digits FROM judged_deposits WHERE dq_check IS NULL)
WHERE regexp_full_match(digits, '[0-9]{13,19}')
