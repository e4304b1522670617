SELECT client_id, country, signup_date, account_type, kyc_status,
    deposits.first_date AS first_deposit_date, trades.first_date AS first_trade_date,
    coalesce(deposits.n, 0) AS total_deposit_count, round(coalesce(deposits.usd, 0), 2) AS total_deposit_amount_usd,
    coalesce(trades.n, 0) AS total_trade_count, round(coalesce(trades.usd, 0), 2) AS total_realized_pnl_usd,
    trades.last_date AS last_trade_date, deposits.last_date AS last_deposit_date,
    (deposits.n IS NOT NULL)::INTEGER AS is_funded_client, (trades.n IS NOT NULL)::INTEGER AS is_trading_client
FROM dim_client_current
LEFT JOIN (
    SELECT client_id, count(*), sum(amount_usd), min(deposit_date), max(deposit_date) FROM completed_deposits GROUP BY 1
) AS deposits(client_id, n, usd, first_date, last_date) USING (client_id)
LEFT JOIN (
    SELECT client_id, count(*), sum(realized_pnl_usd), min(trade_date), max(trade_date) FROM fact_trade GROUP BY 1
) AS trades(client_id, n, usd, first_date, last_date) USING (client_id)
