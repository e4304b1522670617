SELECT source_file_name, source_file_sha256, source_row_number, deposit_id, client_id,
    load_timestamp + INTERVAL 7 DAY AS deadline_at, signup_seen_at,
    CASE WHEN signup_seen_at IS NOT NULL THEN 'late_signup' WHEN deadline_at < TIMESTAMP '2026-07-03' THEN 'expired'
         ELSE 'waiting' END AS outcome
FROM typed_rows
LEFT JOIN first_signups USING (client_id)
WHERE table_name = 'bronze_vendor_deposit' AND deposit_id IS NOT NULL AND client_id IS NOT NULL
    AND (signup_seen_at IS NULL OR signup_seen_at > deadline_at)
