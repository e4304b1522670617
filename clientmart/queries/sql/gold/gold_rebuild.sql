SELECT table_name, count(client_id) AS row_count, count(DISTINCT client_id) AS client_count,
    round(coalesce(sum(usd), 0), 2) AS total_usd
FROM unnest([
    'dim_client_current', 'dim_client_status_risk_scd', 'fact_client_balance_history', 'fact_signup', 'fact_deposit',
    'fact_trade', 'fact_vendor_deposit_reconciliation']) AS names(table_name)
LEFT JOIN (
    SELECT 'dim_client_current' AS table_name, client_id, account_balance_usd AS usd FROM dim_client_current
    UNION ALL SELECT 'dim_client_status_risk_scd', client_id, 0 FROM client_status_risk_scd
    UNION ALL SELECT 'fact_client_balance_history', client_id, account_balance_usd FROM client_balance_history
    UNION ALL SELECT 'fact_signup', client_id, 0 FROM fact_signup
    UNION ALL SELECT 'fact_deposit', client_id, amount_usd FROM fact_deposit
    UNION ALL SELECT 'fact_trade', client_id, realized_pnl_usd FROM fact_trade
    UNION ALL SELECT 'fact_vendor_deposit_reconciliation', client_id, variance_amount_usd FROM vendor_reconciliation
) USING (table_name)
GROUP BY 1
