SELECT client_id, row_number() OVER versions AS version_no, account_balance_usd, effective_from,
    lead(effective_from) OVER versions AS effective_to, (effective_to IS NULL)::INTEGER AS is_current
FROM (
    FROM client_states
    QUALIFY account_balance_usd IS DISTINCT FROM lag(account_balance_usd) OVER (PARTITION BY client_id ORDER BY step)
)
WINDOW versions AS (PARTITION BY client_id ORDER BY step)
