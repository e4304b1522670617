SELECT client_id, clients.country, signups.signup_date, clients.account_type, signups.kyc_status,
    min(activity_date) FILTER (amount_usd IS NOT NULL) AS first_deposit_date,
    min(activity_date) FILTER (amount_usd IS NULL) AS first_trade_date,
    count(amount_usd) AS total_deposit_count,
    round(coalesce(sum(amount_usd), 0), 2) AS total_deposit_amount_usd,
    count(realized_pnl_usd) AS total_trade_count,
    round(coalesce(sum(realized_pnl_usd), 0), 2) AS total_realized_pnl_usd,
    max(activity_date) FILTER (amount_usd IS NULL) AS last_trade_date,
    max(activity_date) FILTER (amount_usd IS NOT NULL) AS last_deposit_date,
    (count(amount_usd) > 0)::INTEGER AS is_funded_client,
    (count(realized_pnl_usd) > 0)::INTEGER AS is_trading_client
FROM dim_client_current AS clients
LEFT JOIN silver_client_signup AS signups USING (client_id)
LEFT JOIN activity_events USING (client_id)
WHERE is_deleted = 0
GROUP BY 1, 2, 3, 4, 5
