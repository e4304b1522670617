SELECT client_id, CASE is_deleted WHEN 1 THEN 'deleted' ELSE 'restricted' END AS reason,
    count(amount_usd) AS deposit_count, round(coalesce(sum(amount_usd), 0), 2) AS deposit_amount_usd,
    count(realized_pnl_usd) AS trade_count, min(activity_date) AS first_date, max(activity_date) AS last_date
FROM (
    FROM activity_events JOIN client_status_risk_scd USING (client_id)
    WHERE effective_from <= activity_date
    QUALIFY version_no = max(version_no) OVER (PARTITION BY client_id, activity_date)
)
WHERE is_deleted = 1 OR lower(account_status) = 'restricted'
GROUP BY 1, 2
