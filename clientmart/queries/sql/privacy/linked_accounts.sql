WITH RECURSIVE contacts AS (
    SELECT client_id, email_token AS contact FROM silver_client_signup WHERE email_masked IS NOT NULL
    UNION ALL
    SELECT client_id, 'phone ' || regexp_replace(phone_number, '[^0-9]', '', 'g') AS contact
    FROM judged_profiles
    WHERE dq_check IS NULL
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY landing_order DESC) = 1 AND length(contact) >= 6 + 7
), reachable AS (
    SELECT client_id, client_id AS other FROM silver_client_signup
    UNION
    SELECT reachable.client_id, theirs.client_id
    FROM reachable
    JOIN contacts AS ours ON ours.client_id = other
    JOIN contacts AS theirs ON theirs.contact = ours.contact
)
SELECT client_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY 1
