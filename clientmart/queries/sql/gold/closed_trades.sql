SELECT * FROM silver_client_trade WHERE lower(status) = 'closed'
