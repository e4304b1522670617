SELECT * EXCLUDE (email_masked, email_token, source_file_name, source_row_number) FROM silver_client_signup
