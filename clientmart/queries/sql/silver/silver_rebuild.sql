SELECT entity_name,
    count(source_file_name) AS rows_read,
    count(source_file_name) - count(dq_check) AS rows_loaded,
    count(dq_check) + CASE entity_name WHEN 'vendor_deposit'
        THEN (SELECT count(*) FROM vendor_header_conformance WHERE verdict = 'blocked') ELSE 0 END AS rows_quarantined,
    count(DISTINCT business_key) FILTER (dq_check IS NULL) AS table_rows,
    CASE entity_name WHEN 'client_cdc' THEN (SELECT max(lsn) FROM silver_client_cdc) END AS max_lsn_applied
FROM unnest(['client_signup', 'client_profile', 'client_deposit', 'vendor_deposit', 'client_trade', 'client_cdc'])
    AS entities(entity_name)
LEFT JOIN judged_rows USING (entity_name)
GROUP BY entity_name
