SELECT delivery_id, file_name, system AS source_system,
    CASE WHEN system LIKE 'baseline%' THEN 'json_array' WHEN system = 'client_cdc' THEN 'jsonl'
         WHEN system = 'vendor_deposit' THEN 'csv' END AS source_format,
    hash AS source_file_sha256,
    CASE WHEN system IS NULL THEN 'ignore'
         WHEN row_number() OVER (PARTITION BY file_name, hash ORDER BY delivery_id) > 1 THEN 'repeat'
         WHEN NOT EXISTS (
            FROM source_file_manifest AS listed
            WHERE listed.source_file_name = file_name AND listed.source_file_sha256 = hash) THEN 'ingest'
         WHEN NOT EXISTS (
            FROM bronze_rows AS landed
            WHERE landed.source_file_name = file_name AND landed.source_file_sha256 = hash
                AND table_name = 'bronze_' || replace(replace(system, 'baseline', 'client'), 'cdc', 'profile_cdc'))
            THEN 'reingest'
         ELSE 'skip' END AS action
FROM (
    SELECT delivery_id, file_name, sha256(content) AS hash,
        CASE WHEN file_name GLOB 'client_signup*.json' THEN 'baseline_signup'
             WHEN file_name GLOB 'client_profile*.json' THEN 'baseline_profile'
             WHEN file_name GLOB 'client_deposit*.json' THEN 'baseline_deposit'
             WHEN file_name GLOB 'client_trade*.json' THEN 'baseline_trade'
             WHEN file_name GLOB 'client_profile_cdc*.jsonl' THEN 'client_cdc'
             WHEN file_name GLOB 'deposits_vendor_*.csv' THEN 'vendor_deposit' END AS system
    FROM inbox_files
)
