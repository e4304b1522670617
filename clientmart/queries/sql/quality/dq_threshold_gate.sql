SELECT entity_name, source_file_name, source_file_sha256,
    count(*) AS rows_read,
    count(*) - count(dq_check) AS rows_loaded,
    count(dq_check) AS rows_quarantined,
    count(*) FILTER (dq_check = 'Critical key null check') AS null_key_rows,
    rows_quarantined / rows_read AS rejected_share,
    null_key_rows * 50 <= rows_read AS passed
FROM judged_rows
GROUP BY 1, 2, 3
