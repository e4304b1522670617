-- Without the run id.
SELECT deposit_id, vendor.client_id,
    CASE WHEN fact.client_id IS NULL THEN 'missing_from_fact' ELSE 'matched_to_fact' END AS reconciliation_status,
    fact.source_system AS fact_source_system,
    round(vendor.amount_usd - fact.amount_usd, 2) AS variance_amount_usd,
    vendor.source_file_name
FROM silver_vendor_deposit AS vendor
LEFT JOIN fact_deposit AS fact USING (deposit_id)
