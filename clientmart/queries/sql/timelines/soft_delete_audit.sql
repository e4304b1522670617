SELECT lsn AS delete_lsn, client_id, effective_at AS deleted_at,
    coalesce(lead(step) OVER turns, steps + 1) - step AS delete_events,
    lead(lsn) OVER turns AS revive_lsn, lead(effective_at) OVER turns AS revived_at
FROM (
    SELECT *, row_number() OVER in_order AS step, count(*) OVER (PARTITION BY client_id) AS steps
    FROM silver_client_cdc
    WINDOW in_order AS (PARTITION BY client_id ORDER BY lsn)
    QUALIFY (op = 'delete') != lag(op = 'delete', 1, false) OVER in_order
)
WINDOW turns AS (PARTITION BY client_id ORDER BY lsn)
QUALIFY op = 'delete'
