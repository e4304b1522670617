SELECT country,
    row_number() OVER (PARTITION BY country ORDER BY total_deposit_amount_usd DESC, client_id)::INTEGER AS client_rank,
    client_id, total_deposit_amount_usd, total_realized_pnl_usd,
    total_deposit_amount_usd / nullif(round(sum(total_deposit_amount_usd) OVER (PARTITION BY country), 2), 0)
        AS country_share
FROM client_activity
WHERE is_funded_client = 1
QUALIFY client_rank <= 10
