SELECT typed_lsn AS lsn, op, client_id, typed_effective_at AS effective_at, risk_category, account_status,
    coalesce(typed_account_balance_usd, 0) AS account_balance_usd, source_file_name, source_row_number
FROM judged_events
WHERE dq_check IS NULL
