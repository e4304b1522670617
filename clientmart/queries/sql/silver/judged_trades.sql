SELECT *,
    CASE WHEN lacks_key THEN 'Critical key null check'
         WHEN is_unknown THEN 'Referential integrity to client'
         WHEN count(*) FILTER (NOT (lacks_key OR is_unknown OR is_malformed)) OVER (
                PARTITION BY trade_id ORDER BY landing_order
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 THEN 'Trade uniqueness'
         WHEN is_malformed THEN 'Value validity' END AS dq_check
FROM (
    SELECT *,
        trade_id IS NULL OR client_id IS NULL AS lacks_key,
        client_id NOT IN (SELECT client_id FROM silver_client_signup) AS is_unknown,
        typed_trade_date IS NULL
            OR (volume_lots IS NOT NULL AND typed_volume_lots IS NULL)
            OR (realized_pnl_usd IS NOT NULL AND typed_realized_pnl_usd IS NULL) AS is_malformed
    FROM typed_rows
    WHERE table_name = 'bronze_client_trade'
)
