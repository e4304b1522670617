SELECT client_id, assigned_manager, account_status, account_balance_usd,
    greatest(last_deposit_date, coalesce(last_trade_date, last_deposit_date)) AS last_activity_date,
    (DATE '2026-07-03' - last_activity_date)::INTEGER AS idle_days, is_trading_client = 0 AS never_traded
FROM client_activity
JOIN dim_client_current USING (client_id)
LEFT JOIN silver_client_signup USING (client_id)
WHERE is_funded_client = 1 AND idle_days >= 90
