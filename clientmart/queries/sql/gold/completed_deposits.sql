SELECT * FROM fact_deposit WHERE lower(deposit_status) = 'completed'
