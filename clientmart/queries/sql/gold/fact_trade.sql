SELECT * EXCLUDE (source_row_number) RENAME (status AS trade_status) FROM silver_client_trade
