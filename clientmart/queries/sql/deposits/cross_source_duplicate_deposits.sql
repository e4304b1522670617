SELECT
    min(deposit_id) FILTER (source_system = 'baseline_deposit') AS baseline_deposit_id,
    min(deposit_id) FILTER (source_system = 'vendor_deposit') AS vendor_deposit_id,
    client_id, deposit_date, amount_usd,
    count(*) FILTER (source_system = 'baseline_deposit') AS baseline_count,
    count(*) FILTER (source_system = 'vendor_deposit') AS vendor_count,
    round(amount_usd * least(baseline_count, vendor_count), 2) AS overcount_usd
FROM completed_deposits
GROUP BY client_id, deposit_date, amount_usd
HAVING count(DISTINCT source_system) = 2
