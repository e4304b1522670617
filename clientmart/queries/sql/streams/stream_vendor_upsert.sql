SELECT * FROM silver_vendor_deposit
