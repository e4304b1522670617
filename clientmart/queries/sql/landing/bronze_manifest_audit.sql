SELECT source_file_name, source_file_sha256, row_count AS manifest_rows, coalesce(landed, 0) AS bronze_rows,
    CASE WHEN row_count IS NULL THEN 'unlisted' WHEN row_count = coalesce(landed, 0) THEN 'complete'
         WHEN landed IS NULL THEN 'rows_missing' ELSE 'count_differs' END AS load_state,
    count(*) OVER (PARTITION BY source_file_name) AS version_count
FROM source_file_manifest
FULL JOIN (SELECT source_file_name, source_file_sha256, count(*) AS landed FROM bronze_rows GROUP BY 1, 2)
    USING (source_file_name, source_file_sha256)
