-- Each client's versions in force at the end of every day of the reporting year.
WITH calendar AS (
    SELECT unnest(generate_series(DATE '2025-07-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS state_date
)
SELECT *
FROM (
    SELECT client_id, state_date, arg_max(COLUMNS('risk_category|account_status|is_deleted'), version_no) AS "\0"
    FROM client_status_risk_scd JOIN calendar ON effective_from < state_date + 1
    GROUP BY 1, 2
)
LEFT JOIN (
    SELECT client_id, state_date, arg_max(account_balance_usd, version_no) AS account_balance_usd
    FROM client_balance_history JOIN calendar ON effective_from < state_date + 1
    GROUP BY 1, 2
) USING (client_id, state_date)
