-- Each client's state at the start and after every event.
SELECT client_id, lsn, effective_from, is_deleted,
    row_number() OVER so_far AS step,
    last_value(risk_category IGNORE NULLS) OVER so_far AS risk_category,
    last_value(account_status IGNORE NULLS) OVER so_far AS account_status,
    coalesce(balance, 0) AS account_balance_usd,
    last_value(balance IGNORE NULLS) OVER so_far AS carried_balance_usd
FROM (
    SELECT client_id, NULL AS lsn, effective_from, 0 AS is_deleted, risk_category, account_status,
        account_balance_usd AS balance
    FROM client_base_state
    UNION ALL
    SELECT client_id, typed_lsn, typed_effective_at, (op = 'delete')::INTEGER, risk_category, account_status,
        typed_account_balance_usd
    FROM judged_events WHERE dq_check IS NULL
)
WINDOW so_far AS (PARTITION BY client_id ORDER BY lsn NULLS FIRST)
