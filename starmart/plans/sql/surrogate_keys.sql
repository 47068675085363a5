-- Hashed keys of every distinct redemption.
SELECT redemption_id,
       md5(COALESCE(CAST(redemption_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || COALESCE(CAST(voucher_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || COALESCE(CAST(student_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || COALESCE(CAST(course_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || COALESCE(CAST(redemption_date AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS voucher_redemption_key,
       md5(COALESCE(CAST(voucher_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS voucher_key, md5(COALESCE(CAST(student_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS student_key,
       md5(COALESCE(CAST(course_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS course_key, md5(COALESCE(CAST(redemption_date AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS redemption_date_key
FROM (SELECT DISTINCT * FROM raw_voucher_redemptions) r
