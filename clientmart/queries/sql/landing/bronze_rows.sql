-- The six bronze tables stacked.
SELECT 'bronze_client_signup' AS table_name, * FROM bronze_client_signup
UNION ALL BY NAME SELECT 'bronze_client_profile' AS table_name, * FROM bronze_client_profile
UNION ALL BY NAME SELECT 'bronze_client_deposit' AS table_name, * FROM bronze_client_deposit
UNION ALL BY NAME SELECT 'bronze_vendor_deposit' AS table_name, * FROM bronze_vendor_deposit
UNION ALL BY NAME SELECT 'bronze_client_trade' AS table_name, * FROM bronze_client_trade
UNION ALL BY NAME SELECT 'bronze_client_profile_cdc' AS table_name, * FROM bronze_client_profile_cdc
