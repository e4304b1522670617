SELECT typed_lsn AS lsn, client_id,
    min(load_timestamp) OVER (PARTITION BY client_id ORDER BY typed_lsn DESC) < load_timestamp AS arrived_late,
    date_diff('second', typed_effective_at, max(typed_effective_at) OVER (PARTITION BY client_id ORDER BY typed_lsn))
        AS backdated_seconds
FROM judged_events
WHERE dq_check IS NULL
QUALIFY arrived_late OR backdated_seconds > 0
