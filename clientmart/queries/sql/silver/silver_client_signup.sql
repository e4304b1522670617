SELECT client_id, typed_signup_date AS signup_date, country,
    CASE WHEN contains(email, '@')
        THEN split_part(email, '@', 1)[:1] || '***' || email[strpos(email, '@'):] END AS email_masked,
    sha256(lower(replace(coalesce(email, ''), 'İ', 'i' || chr(775)))) AS email_token,
    referral_source, account_type, kyc_status, signup_platform, promo_code, assigned_manager,
    source_file_name, source_row_number
FROM judged_signups
WHERE dq_check IS NULL
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY landing_order DESC) = 1
