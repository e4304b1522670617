SELECT * FROM client_status_risk_scd
