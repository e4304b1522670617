SELECT *,
    CASE WHEN lacks_key THEN 'Critical key null check'
         WHEN is_malformed THEN 'Value validity'
         WHEN count(*) FILTER (NOT (lacks_key OR is_malformed)) OVER (
                PARTITION BY typed_lsn ORDER BY landing_order
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 THEN 'CDC sequence uniqueness' END AS dq_check
FROM (
    SELECT *,
        lsn IS NULL OR op IS NULL OR client_id IS NULL AS lacks_key,
        typed_lsn IS NULL OR typed_effective_at IS NULL
            OR (account_balance_usd IS NOT NULL AND typed_account_balance_usd IS NULL) AS is_malformed
    FROM typed_rows
    WHERE table_name = 'bronze_client_profile_cdc'
)
