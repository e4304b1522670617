SELECT * FROM dim_client_current
