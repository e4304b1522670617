SELECT deposit_id, client_id, deposit_date, amount_usd, fee_usd, payment_method, processing_days,
    status AS deposit_status, source_system, source_file_name
FROM (
    SELECT *, 'baseline_deposit' AS source_system FROM silver_client_deposit
    UNION ALL
    SELECT *, 'vendor_deposit' FROM silver_vendor_deposit ANTI JOIN silver_client_deposit USING (deposit_id)
)
