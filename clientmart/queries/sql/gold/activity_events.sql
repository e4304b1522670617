-- Completed deposits and closed trades on one axis.
SELECT client_id, deposit_date AS activity_date, amount_usd, NULL::DOUBLE AS realized_pnl_usd FROM completed_deposits
UNION ALL
SELECT client_id, trade_date, NULL, realized_pnl_usd FROM closed_trades
