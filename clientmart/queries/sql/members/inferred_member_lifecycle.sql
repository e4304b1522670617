SELECT client_id, min(load_timestamp) AS first_seen_at, signup_seen_at, first_seen_at + INTERVAL 7 DAY AS expires_at,
    count(*) FILTER (signup_seen_at IS NULL OR load_timestamp < signup_seen_at) AS early_rows,
    CASE WHEN signup_seen_at <= expires_at THEN 'backfilled' WHEN signup_seen_at > expires_at THEN 'backfilled_late'
         WHEN TIMESTAMP '2026-07-03' > expires_at THEN 'expired' ELSE 'waiting' END AS member_state,
    CASE WHEN member_state IN ('backfilled', 'waiting') THEN 'warning' ELSE 'critical' END AS severity
FROM typed_rows
LEFT JOIN first_signups USING (client_id)
WHERE client_id IS NOT NULL AND table_name NOT IN ('bronze_client_signup', 'bronze_client_profile')
GROUP BY client_id, signup_seen_at
HAVING signup_seen_at IS NULL OR first_seen_at < signup_seen_at
