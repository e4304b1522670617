SELECT date_trunc('month', deposit_date)::DATE AS deposit_month, source_system, lower(payment_method) AS payment_method,
    count(*) AS deposit_count, count(*) FILTER (is_completed) AS completed_count,
    round(coalesce(sum(amount_usd) FILTER (is_completed), 0), 2) AS amount_usd,
    round(coalesce(sum(fee_usd) FILTER (is_completed), 0), 2) AS fee_usd,
    avg(processing_days) FILTER (is_completed) AS avg_processing_days
FROM (SELECT *, lower(deposit_status) = 'completed' AS is_completed FROM fact_deposit)
GROUP BY 1, 2, 3
