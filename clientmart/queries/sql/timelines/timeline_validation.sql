WITH periods AS (
    SELECT 'status' AS history_name, client_id, version_no, effective_from, coalesce(effective_to, 'infinity') AS ends_at
    FROM client_status_risk_scd
    UNION ALL
    SELECT 'balance', client_id, version_no, effective_from, coalesce(effective_to, 'infinity')
    FROM client_balance_history
)
SELECT history_name, client_id, count(*) AS version_count,
    count(*) FILTER (ends_at < effective_from) AS inverted_count,
    count(*) FILTER (ends_at = effective_from) AS empty_count,
    count(*) FILTER (shares_an_instant) AS overlap_count
FROM (
    SELECT *, EXISTS (
        FROM periods AS other
        WHERE other.history_name = own.history_name AND other.client_id = own.client_id
            AND other.version_no != own.version_no
            AND greatest(other.effective_from, own.effective_from) < least(other.ends_at, own.ends_at)
    ) AS shares_an_instant
    FROM periods AS own
)
GROUP BY 1, 2
HAVING inverted_count + empty_count + overlap_count > 0
