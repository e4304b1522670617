SELECT table_name, column_name, business_key,
    CASE WHEN regexp_matches(text, '[^ ]@[^ ]') THEN 'email'
         WHEN regexp_full_match(translate(text, ' -', ''), '[0-9]{13,19}') THEN 'card' END AS leak_kind
FROM (
    SELECT 'fact_signup' AS table_name, client_id AS business_key, column_name, text
    FROM fact_signup UNPIVOT (text FOR column_name IN (
        country, referral_source, account_type, kyc_status, signup_platform, promo_code, assigned_manager))
    UNION ALL
    SELECT 'fact_deposit', deposit_id, column_name, text
    FROM fact_deposit UNPIVOT (text FOR column_name IN (payment_method, deposit_status))
    UNION ALL
    SELECT 'fact_trade', trade_id, column_name, text
    FROM fact_trade UNPIVOT (text FOR column_name IN (instrument, trade_status))
)
WHERE leak_kind IS NOT NULL
