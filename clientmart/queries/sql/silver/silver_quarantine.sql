-- Without the free-text columns raw_record and error_message.
SELECT *, CASE dq_check WHEN 'Referential integrity to client' THEN 'warning' ELSE 'critical' END AS severity
FROM judged_rows
WHERE dq_check IS NOT NULL
