SELECT date_trunc('month', effective_from)::DATE AS change_month, attribute_name, from_value, to_value,
    count(*) AS transition_count, count(DISTINCT client_id) AS client_count
FROM (
    SELECT *, lower(stated) AS to_value,
        lag(lower(stated)) OVER (PARTITION BY client_id, attribute_name ORDER BY version_no) AS from_value
    FROM client_status_risk_scd UNPIVOT (stated FOR attribute_name IN (risk_category, account_status))
)
WHERE from_value != to_value
GROUP BY 1, 2, 3, 4
