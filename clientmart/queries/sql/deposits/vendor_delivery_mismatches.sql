SELECT deposit_id,
    CASE WHEN fact.client_id IS NULL THEN 'missing_from_fact'
         WHEN vendor.client_id IS DISTINCT FROM fact.client_id THEN 'client'
         WHEN round(vendor_amount_usd - fact.amount_usd, 2) IS DISTINCT FROM 0 THEN 'amount'
         WHEN lower(coalesce(status, 'unknown')) != lower(deposit_status) THEN 'status' END AS mismatch,
    vendor_amount_usd, fact.amount_usd AS fact_amount_usd,
    round(vendor_amount_usd - fact.amount_usd, 2) AS variance_amount_usd, vendor.source_file_name
FROM (
    SELECT *, CASE WHEN amount_usd IS NULL THEN 0 ELSE typed_amount_usd END AS vendor_amount_usd
    FROM typed_rows
    WHERE table_name = 'bronze_vendor_deposit' AND deposit_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY deposit_id ORDER BY landing_order DESC) = 1
) AS vendor
LEFT JOIN fact_deposit AS fact USING (deposit_id)
WHERE mismatch IS NOT NULL
