SELECT country, count(deposit_id) AS deposit_count,
    row_number() OVER (ORDER BY count(deposit_id) != 0, count(deposit_id) DESC, country)::INTEGER AS sort_position
FROM dim_client_current
LEFT JOIN completed_deposits USING (client_id)
GROUP BY country
