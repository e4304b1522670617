SELECT *,
    CASE WHEN regexp_matches(date_of_birth, '^[0-9]{4}') THEN date_of_birth[:4]::INTEGER END AS birth_year,
    CASE WHEN client_id IS NULL OR client_id NOT IN (SELECT client_id FROM silver_client_signup)
            THEN 'Referential integrity to client'
         WHEN account_balance_usd IS NOT NULL AND typed_account_balance_usd IS NULL
            THEN 'Value validity' END AS dq_check
FROM typed_rows
WHERE table_name = 'bronze_client_profile'
