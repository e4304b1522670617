SELECT trade_id, client_id, typed_trade_date AS trade_date, instrument,
    coalesce(typed_volume_lots, 0) AS volume_lots,
    coalesce(typed_realized_pnl_usd, 0) AS realized_pnl_usd,
    coalesce(status, 'unknown') AS status,
    source_file_name, source_row_number
FROM judged_trades
WHERE dq_check IS NULL
