SELECT table_name[8:] AS entity_name, date_trunc('hour', load_timestamp) AS hour_start, count(*) AS row_count,
    count(*) FILTER (client_id IS NULL OR coalesce(trade_id, deposit_id) IS NULL) AS null_key_rows,
    null_key_rows * 50 > row_count AS alert
FROM typed_rows
WHERE table_name IN ('bronze_client_trade', 'bronze_vendor_deposit')
GROUP BY 1, 2
