WITH versions AS (
    SELECT source_file_name, source_file_sha256,
        row_number() OVER (PARTITION BY source_file_name ORDER BY min(load_timestamp), source_file_sha256) AS version_no,
        count(*) OVER (PARTITION BY source_file_name) AS version_count
    FROM bronze_vendor_deposit
    GROUP BY 1, 2
), stated AS (
    SELECT source_file_name, deposit_id, version_no, version_count, amount_usd,
        [client_id, deposit_date, amount_usd, fee_usd, payment_method, method, processing_days, status] AS content
    FROM typed_rows JOIN versions USING (source_file_name, source_file_sha256)
    WHERE table_name = 'bronze_vendor_deposit' AND deposit_id IS NOT NULL AND version_count > 1
    QUALIFY row_number() OVER (PARTITION BY source_file_name, version_no, deposit_id ORDER BY source_row_number) = 1
)
SELECT source_file_name, deposit_id,
    CASE WHEN earliest.content IS NULL THEN 'added' WHEN latest.content IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    earliest.amount_usd AS old_amount, latest.amount_usd AS new_amount
FROM (FROM stated WHERE version_no = 1) AS earliest
FULL JOIN (FROM stated WHERE version_no = version_count) AS latest USING (source_file_name, deposit_id)
WHERE earliest.content IS DISTINCT FROM latest.content
