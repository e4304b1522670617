SELECT layer, client_id,
    CASE WHEN layer = 'silver' THEN email_masked END AS email_masked,
    CASE WHEN layer != 'curated' THEN email_token END AS email_token,
    CASE WHEN layer != 'curated' THEN full_name_masked END AS full_name_masked,
    CASE WHEN layer = 'silver' THEN full_name_token END AS full_name_token,
    CASE WHEN layer != 'curated' THEN phone_masked END AS phone_masked,
    age_band,
    CASE WHEN layer != 'curated' THEN is_dob_anomaly END AS is_dob_anomaly
FROM (SELECT *, unnest(['silver', 'gold', 'curated']) AS layer FROM silver_client_signup)
LEFT JOIN silver_client_profile USING (client_id)
