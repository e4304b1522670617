-- Rows are turned into JSON so that a column can be looked up by its name.
SELECT table_name, column_name,
    count(raw) AS row_count,
    count(raw) - count(typed ->> column_name) AS missing_count,
    count(*) FILTER ((typed ->> column_name) != (raw ->> column_name)) AS padded_count,
    count(typed ->> column_name) FILTER (json_type(typed, 'typed_' || column_name) = 'NULL') AS malformed_count
FROM (
    SELECT 'bronze_client_signup' AS table_name, column_name FROM (DESCRIBE bronze_client_signup)
    UNION ALL SELECT 'bronze_client_profile', column_name FROM (DESCRIBE bronze_client_profile)
    UNION ALL SELECT 'bronze_client_deposit', column_name FROM (DESCRIBE bronze_client_deposit)
    UNION ALL SELECT 'bronze_vendor_deposit', column_name FROM (DESCRIBE bronze_vendor_deposit)
    UNION ALL SELECT 'bronze_client_trade', column_name FROM (DESCRIBE bronze_client_trade)
    UNION ALL SELECT 'bronze_client_profile_cdc', column_name FROM (DESCRIBE bronze_client_profile_cdc)
)
LEFT JOIN (
    SELECT table_name, to_json(bronze_rows) AS raw, to_json(typed_rows) AS typed
    FROM bronze_rows
    JOIN typed_rows USING (table_name, source_file_name, source_file_sha256, source_row_number)
) USING (table_name)
WHERE column_name NOT LIKE 'source_%' AND column_name != 'load_timestamp'
GROUP BY 1, 2
