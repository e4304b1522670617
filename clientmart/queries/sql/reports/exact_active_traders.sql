-- The true counts that approx_active_traders estimates.
SELECT today.trade_date, trade_count, daily_traders, count(DISTINCT client_id) AS monthly_traders
FROM (
    SELECT trade_date, count(*) AS trade_count, count(DISTINCT client_id) AS daily_traders FROM closed_trades GROUP BY 1
) AS today
JOIN closed_trades AS recent ON recent.trade_date BETWEEN today.trade_date - 29 AND today.trade_date
GROUP BY 1, 2, 3
