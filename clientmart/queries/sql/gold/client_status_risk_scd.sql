SELECT client_id, row_number() OVER versions AS version_no, risk_category, account_status, effective_from,
    lead(effective_from) OVER versions AS effective_to, (effective_to IS NULL)::INTEGER AS is_current, is_deleted
FROM (
    FROM client_states
    QUALIFY (risk_category, account_status, is_deleted)
        IS DISTINCT FROM lag((risk_category, account_status, is_deleted)) OVER (PARTITION BY client_id ORDER BY step)
)
WINDOW versions AS (PARTITION BY client_id ORDER BY step)
