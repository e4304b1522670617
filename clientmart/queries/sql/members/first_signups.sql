SELECT client_id, min(load_timestamp) AS signup_seen_at FROM judged_signups WHERE dq_check IS NULL GROUP BY 1
