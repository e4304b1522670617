-- Every bronze row that silver reads, with its first failing check.
SELECT entity_name, source_file_name, source_file_sha256, source_row_number, dq_check, business_key
FROM (
    SELECT 'client_signup' AS entity_name, client_id AS business_key, * FROM judged_signups
    UNION ALL BY NAME SELECT 'client_profile' AS entity_name, client_id AS business_key, * FROM judged_profiles
    UNION ALL BY NAME SELECT table_name[8:] AS entity_name, deposit_id AS business_key, * FROM judged_deposits
    UNION ALL BY NAME SELECT 'client_trade' AS entity_name, trade_id AS business_key, * FROM judged_trades
    UNION ALL BY NAME SELECT 'client_cdc' AS entity_name, lsn AS business_key, * FROM judged_events
)
