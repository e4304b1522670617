SELECT source_file_name, source_file_sha256,
    CASE WHEN len(missing) > 0 THEN 'blocked' WHEN 'payment_method' IN header THEN 'ok' ELSE 'mapped' END AS verdict,
    CASE verdict WHEN 'blocked' THEN 'critical' WHEN 'mapped' THEN 'warning' END AS severity,
    nullif(array_to_string(missing, ', '), '') AS missing_headers
FROM (
    SELECT *,
        string_split(coalesce(header_columns, ''), ',') AS header,
        [name FOR name IN ['amount_usd', 'client_id', 'deposit_date', 'deposit_id', 'fee_usd', 'processing_days', 'status']
            IF name NOT IN header]
        || CASE WHEN 'payment_method' IN header OR 'method' IN header THEN [] ELSE ['payment_method_or_method'] END
        AS missing
    FROM source_file_manifest
    WHERE source_system = 'vendor_deposit'
)
