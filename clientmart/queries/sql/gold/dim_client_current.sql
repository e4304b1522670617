SELECT client_id, signup_date, country, account_type, kyc_status,
    latest.risk_category, latest.account_status, latest.account_balance_usd, is_deleted,
    latest.effective_from AS current_effective_from, lsn AS latest_cdc_lsn
FROM client_base_state
JOIN client_states AS latest USING (client_id)
QUALIFY step = max(step) OVER (PARTITION BY client_id)
