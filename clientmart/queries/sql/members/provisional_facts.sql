SELECT entity_name, business_key, client_id, business_date, coalesce(amount, 0) AS amount_usd, expires_at
FROM (
    SELECT table_name[8:] AS entity_name, deposit_id AS business_key, client_id, typed_deposit_date AS business_date,
        typed_amount_usd AS amount, is_unknown, landing_order
    FROM judged_deposits WHERE NOT (lacks_key OR is_malformed OR is_negative)
    UNION ALL
    SELECT 'client_trade', trade_id, client_id, typed_trade_date, typed_realized_pnl_usd, is_unknown, landing_order
    FROM judged_trades WHERE NOT (lacks_key OR is_malformed)
)
LEFT JOIN inferred_member_lifecycle USING (client_id)
WHERE NOT is_unknown OR member_state = 'waiting'
QUALIFY row_number() OVER (PARTITION BY entity_name, business_key ORDER BY landing_order) = 1 AND is_unknown
