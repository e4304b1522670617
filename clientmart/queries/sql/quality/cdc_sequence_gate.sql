SELECT typed_lsn AS lsn,
    count(*) AS copy_count,
    count(DISTINCT source_file_name) AS file_count,
    min(source_file_name) AS first_file_name,
    CASE count(DISTINCT [op, client_id, effective_at, risk_category, account_status, account_balance_usd])
        WHEN 1 THEN 'replay' ELSE 'conflict' END AS repeat_kind
FROM typed_rows
WHERE typed_lsn IS NOT NULL
GROUP BY typed_lsn
HAVING count(*) > 1
