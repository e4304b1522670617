SELECT client_id, signup_date, country, account_type, kyc_status,
    coalesce(risk_category, 'unknown') AS risk_category,
    coalesce(account_status, CASE lower(kyc_status) WHEN 'approved' THEN 'active' WHEN 'pending' THEN 'pending_review'
        WHEN 'rejected' THEN 'restricted' ELSE 'unknown' END) AS account_status,
    coalesce(account_balance_usd, 0) AS account_balance_usd,
    signup_date::TIMESTAMP AS effective_from
FROM silver_client_signup
LEFT JOIN silver_client_profile USING (client_id)
UNION ALL
SELECT DISTINCT client_id, NULL::DATE, 'unknown', 'inferred', 'unknown', 'unknown', 'unknown', 0, TIMESTAMP '2026-07-03'
FROM silver_client_cdc ANTI JOIN silver_client_signup USING (client_id)
