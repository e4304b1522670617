-- DuckDB lower-cases letter by letter, so the dotted capital I and the final sigma are spelled out.
SELECT client_id,
    array_to_string([word[:1] || repeat('*', length(word) - 1)
        FOR word IN regexp_split_to_array(full_name, '[\t-\r\x85\pZ]+')], ' ') AS full_name_masked,
    sha256(lower(regexp_replace(
        replace(coalesce(full_name, ''), 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))) AS full_name_token,
    CASE WHEN 2026 - birth_year >= 65 THEN '65_plus'
         WHEN 2026 - birth_year >= 55 THEN '55_64'
         WHEN 2026 - birth_year >= 45 THEN '45_54'
         WHEN 2026 - birth_year >= 35 THEN '35_44'
         WHEN 2026 - birth_year >= 25 THEN '25_34'
         WHEN 2026 - birth_year >= 18 THEN '18_24'
         WHEN birth_year IS NOT NULL THEN 'under_18' END AS age_band,
    lpad(right(phone_number, 4), length(phone_number)::INTEGER, '*') AS phone_masked,
    coalesce(risk_category, 'unknown') AS risk_category,
    coalesce(account_status, 'unknown') AS account_status,
    coalesce(typed_account_balance_usd, 0) AS account_balance_usd,
    typed_last_login_at AS last_login_at,
    coalesce(birth_year < 1900, false)::INTEGER AS is_dob_anomaly,
    source_file_name, source_row_number
FROM judged_profiles
WHERE dq_check IS NULL
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY landing_order DESC) = 1
