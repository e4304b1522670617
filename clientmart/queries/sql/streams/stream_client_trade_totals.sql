SELECT client_id, count(*) AS total_trade_count, round(sum(realized_pnl_usd), 2) AS total_realized_pnl_usd,
    min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date
FROM closed_trades
GROUP BY 1
