-- The deposit rows of both sources that silver reads, each with its first failing check.
SELECT *,
    CASE WHEN lacks_key THEN 'Critical key null check'
         WHEN is_malformed THEN 'Value validity'
         WHEN count(*) FILTER (NOT (lacks_key OR is_malformed OR is_unknown OR is_negative)) OVER (
                PARTITION BY table_name, deposit_id ORDER BY landing_order
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 THEN 'Deposit uniqueness'
         WHEN is_unknown THEN 'Referential integrity to client'
         WHEN is_negative THEN 'Financial validity' END AS dq_check
FROM (
    SELECT *,
        deposit_id IS NULL OR client_id IS NULL AS lacks_key,
        typed_deposit_date IS NULL
            OR (amount_usd IS NOT NULL AND typed_amount_usd IS NULL)
            OR (fee_usd IS NOT NULL AND typed_fee_usd IS NULL)
            OR (processing_days IS NOT NULL AND typed_processing_days IS NULL) AS is_malformed,
        client_id NOT IN (SELECT client_id FROM silver_client_signup) AS is_unknown,
        coalesce(lower(status) = 'completed' AND typed_amount_usd < 0, false) AS is_negative
    FROM typed_rows AS bronze
    WHERE table_name = 'bronze_client_deposit' OR (table_name = 'bronze_vendor_deposit' AND EXISTS (
        FROM vendor_header_conformance AS header
        WHERE verdict != 'blocked' AND header.source_file_name = bronze.source_file_name
            AND header.source_file_sha256 = bronze.source_file_sha256))
)
