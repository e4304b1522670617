SELECT *,
    CASE WHEN client_id IS NULL THEN 'Critical key null check'
         WHEN country IS NULL OR typed_signup_date IS NULL THEN 'Value validity' END AS dq_check
FROM typed_rows
WHERE table_name = 'bronze_client_signup'
