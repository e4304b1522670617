-- The sorted amounts whose quantiles approx_deposit_quantiles estimates.
SELECT country, list(amount_usd ORDER BY amount_usd) AS amounts
FROM completed_deposits
JOIN silver_client_signup USING (client_id)
GROUP BY 1
