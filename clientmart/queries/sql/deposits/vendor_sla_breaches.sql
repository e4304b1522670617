SELECT source_file_name, expected_delivery_date,
    make_timestamp(epoch_us(first_arrival)) AS arrived_at,
    CASE WHEN first_arrival IS NULL THEN 'missing' ELSE 'late' END AS status,
    'warning' AS severity,
    (epoch_us(coalesce(first_arrival, TIMESTAMPTZ '2026-07-03 00:00:00+00')) - epoch_us(due_at)) // 1000000 AS delay_seconds
FROM expected_deliveries
LEFT JOIN (SELECT source_file_name, min(first_seen_at) AS first_arrival FROM source_file_manifest GROUP BY 1)
    USING (source_file_name)
WHERE due_at < TIMESTAMPTZ '2026-07-03 00:00:00+00' AND (first_arrival IS NULL OR first_arrival > due_at)
