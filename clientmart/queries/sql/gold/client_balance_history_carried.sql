SELECT client_id, row_number() OVER versions AS version_no, carried_balance_usd AS account_balance_usd, effective_from,
    lead(effective_from) OVER versions AS effective_to, (effective_to IS NULL)::INTEGER AS is_current
FROM (
    FROM client_states
    QUALIFY carried_balance_usd IS DISTINCT FROM lag(carried_balance_usd) OVER (PARTITION BY client_id ORDER BY step)
)
WINDOW versions AS (PARTITION BY client_id ORDER BY step)
