SELECT 'critical_dq' AS alert_type, source_file_name, severity, count(*) AS finding_count,
    string_agg(DISTINCT dq_check, ',' ORDER BY dq_check) AS checks
FROM dq_findings
WHERE severity = 'critical'
GROUP BY source_file_name, severity
UNION ALL
SELECT status || '_file', source_file_name, 'warning', 1, 'Vendor freshness' FROM vendor_sla_breaches
