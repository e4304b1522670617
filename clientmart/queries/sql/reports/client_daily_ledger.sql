SELECT DISTINCT client_id, activity_date,
    round(coalesce(sum(amount_usd) OVER that_day, 0), 2) AS deposit_usd,
    round(coalesce(sum(realized_pnl_usd) OVER that_day, 0), 2) AS pnl_usd,
    round(coalesce(sum(amount_usd) OVER to_date, 0), 2) AS running_deposit_usd,
    round(coalesce(sum(realized_pnl_usd) OVER to_date, 0), 2) AS running_pnl_usd
FROM activity_events
WINDOW that_day AS (PARTITION BY client_id, activity_date), to_date AS (PARTITION BY client_id ORDER BY activity_date)
