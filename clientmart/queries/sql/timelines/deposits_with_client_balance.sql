SELECT deposit_id, deposits.client_id, deposit_date, amount_usd,
    account_balance_usd AS opening_balance_usd, effective_from AS balance_since,
    CASE WHEN account_balance_usd > 0 THEN amount_usd / account_balance_usd END AS amount_to_balance
FROM fact_deposit AS deposits
LEFT JOIN client_balance_history AS versions ON versions.client_id = deposits.client_id AND effective_from <= deposit_date
QUALIFY row_number() OVER (PARTITION BY deposit_id ORDER BY version_no DESC) = 1
