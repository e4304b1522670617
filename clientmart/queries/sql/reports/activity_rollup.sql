SELECT detail_level,
    CASE WHEN detail_level >= 1 THEN country ELSE 'all' END AS country,
    CASE WHEN detail_level >= 2 THEN coalesce(account_type, 'unknown') ELSE 'all' END AS account_type,
    CASE WHEN detail_level >= 3 THEN coalesce(age_band, 'unknown') ELSE 'all' END AS age_band,
    count(*) AS client_count, sum(is_funded_client)::BIGINT AS funded_count,
    sum(is_trading_client)::BIGINT AS trading_count,
    round(sum(total_deposit_amount_usd), 2) AS deposit_usd, round(sum(total_realized_pnl_usd), 2) AS pnl_usd
FROM (SELECT *, unnest([0, 1, 2, 3]) AS detail_level FROM client_activity)
LEFT JOIN silver_client_profile USING (client_id)
GROUP BY 1, 2, 3, 4
