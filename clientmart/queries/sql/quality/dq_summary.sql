SELECT stage_name, dq_check, severity,
    count(*) AS finding_count,
    count(DISTINCT source_file_name) AS file_count,
    count(DISTINCT business_key) AS key_count,
    first(source_file_name ORDER BY in_file DESC, source_file_name) AS worst_file,
    max(in_file) AS worst_file_findings
FROM (
    SELECT *, count(*) OVER (PARTITION BY stage_name, dq_check, severity, source_file_name) AS in_file FROM dq_findings
)
GROUP BY 1, 2, 3
