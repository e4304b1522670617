SELECT deposit_id, client_id, typed_deposit_date AS deposit_date,
    coalesce(typed_amount_usd, 0) AS amount_usd,
    coalesce(typed_fee_usd, 0) AS fee_usd,
    coalesce(payment_method, method,
        IF(regexp_full_match(translate(credit_card, ' -', ''), '[0-9]{13,19}'), NULL, credit_card),
        'unknown') AS payment_method,
    coalesce(typed_processing_days, 0) AS processing_days,
    coalesce(status, 'unknown') AS status,
    source_file_name, source_row_number, table_name, load_timestamp
FROM judged_deposits
WHERE dq_check IS NULL
