SELECT date_trunc('month', signup_date)::DATE AS signup_month, coalesce(referral_source, 'unknown') AS referral_source,
    count(*) AS signup_count,
    count(*) FILTER (lower(activity.kyc_status) = 'approved') AS approved_count,
    count(*) FILTER (is_funded_client = 1) AS funded_count,
    count(*) FILTER (is_funded_client = 1 AND is_trading_client = 1) AS funded_trading_count,
    avg(first_deposit_date - signup_date) AS avg_days_to_deposit
FROM client_activity AS activity
JOIN silver_client_signup USING (client_id, signup_date)
GROUP BY 1, 2
