SELECT trade_id, trades.client_id, trade_date, version_no, risk_category, account_status, is_deleted
FROM silver_client_trade AS trades
LEFT JOIN client_status_risk_scd AS versions ON versions.client_id = trades.client_id AND effective_from <= trade_date
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY version_no DESC) = 1
