SELECT state_date AS balance_date, lower(risk_category) AS risk_category, count(*) AS client_count,
    round(coalesce(sum(account_balance_usd), 0), 2) AS total_balance_usd
FROM end_of_day_states
WHERE is_deleted = 0
GROUP BY 1, 2
