WITH judged AS (
    SELECT table_name, source_file_name, source_file_sha256, source_row_number, dq_check, 'deposit' AS kind,
        deposit_id AS id, lower(status) = 'completed' AS counts, coalesce(typed_amount_usd, 0) AS amount
    FROM judged_deposits
    UNION ALL
    SELECT table_name, source_file_name, source_file_sha256, source_row_number, dq_check, 'trade',
        trade_id, lower(status) = 'closed', coalesce(typed_realized_pnl_usd, 0)
    FROM judged_trades
), in_gold AS (
    SELECT table_name AS gold_table, kind AS gold_kind, id AS gold_id, source_file_name AS gold_file_name,
        source_file_sha256 AS gold_file_sha256, source_row_number AS gold_row_number
    FROM judged
    WHERE dq_check IS NULL
    QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY table_name = 'bronze_vendor_deposit') = 1
)
SELECT table_name[8:] AS entity_name, source_file_name, source_file_sha256, source_row_number,
    coalesce(deposit_id, trade_id) AS business_key, client_id,
    CASE WHEN kind IS NULL THEN 'unread' WHEN dq_check IS NOT NULL THEN 'quarantined'
         WHEN gold_table != table_name THEN 'shadowed' WHEN counts IS NOT TRUE THEN 'status_excluded'
         WHEN is_deleted = 1 THEN 'client_deleted' ELSE 'counted' END AS fate,
    gold_file_name, gold_file_sha256, gold_row_number, CASE WHEN fate = 'counted' THEN amount END AS counted_usd
FROM typed_rows
LEFT JOIN judged USING (table_name, source_file_name, source_file_sha256, source_row_number)
LEFT JOIN dim_client_current USING (client_id)
LEFT JOIN in_gold
    ON gold_id = coalesce(deposit_id, trade_id) AND gold_kind = IF(trade_id IS NULL, 'deposit', 'trade')
WHERE table_name IN ('bronze_client_deposit', 'bronze_vendor_deposit', 'bronze_client_trade')
