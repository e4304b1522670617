SELECT * EXCLUDE (table_name, load_timestamp) FROM accepted_deposits WHERE table_name = 'bronze_client_deposit'
