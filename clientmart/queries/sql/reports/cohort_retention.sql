SELECT cohort_month, date_diff('month', cohort_month, activity_date)::INTEGER AS month_offset, cohort_size,
    count(DISTINCT client_id) AS active_clients, active_clients / cohort_size AS retention
FROM (
    SELECT client_id, date_trunc('month', signup_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', signup_date)) AS cohort_size
    FROM silver_client_signup
)
JOIN activity_events USING (client_id)
WHERE activity_date >= cohort_month
GROUP BY 1, 2, 3
