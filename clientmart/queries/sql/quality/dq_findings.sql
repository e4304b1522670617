-- Without the free-text column details.
SELECT 'silver' AS stage_name, dq_check, severity, source_file_name, business_key FROM silver_quarantine
UNION ALL
SELECT 'silver', 'Vendor schema conformance', severity, source_file_name, NULL
FROM vendor_header_conformance WHERE verdict != 'ok'
UNION ALL
SELECT 'silver', 'PII plausibility', 'warning', source_file_name, client_id
FROM judged_profiles WHERE dq_check IS NULL AND birth_year < 1900
UNION ALL
SELECT 'silver', CASE WHEN method IS NULL THEN 'Baseline schema anomaly' ELSE 'Vendor schema conformance' END,
    'warning', source_file_name, deposit_id
FROM judged_deposits WHERE NOT lacks_key AND payment_method IS NULL AND coalesce(method, credit_card) IS NOT NULL
UNION ALL
SELECT 'gold', 'CDC baseline overlap', 'warning', source_file_name, client_id
FROM silver_client_cdc SEMI JOIN silver_client_signup USING (client_id) WHERE op = 'insert'
UNION ALL
SELECT 'gold', CASE op WHEN 'insert' THEN 'Late-arriving dimensions' ELSE 'Referential integrity to client' END,
    'warning', source_file_name, client_id
FROM silver_client_cdc ANTI JOIN silver_client_signup USING (client_id)
