-- Redemption fact over distinct rows (the stored copy).
SELECT md5(COALESCE(CAST(redemption_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || COALESCE(CAST(voucher_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || COALESCE(CAST(student_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || COALESCE(CAST(course_id AS VARCHAR), '_dbt_utils_surrogate_key_null_') || '-' || COALESCE(CAST(redemption_date AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS voucher_redemption_key,
       redemption_id, md5(COALESCE(CAST(voucher_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS voucher_key, md5(COALESCE(CAST(student_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS student_key,
       md5(COALESCE(CAST(course_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS course_key, md5(COALESCE(CAST(redemption_date AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS redemption_date_key,
       redemption_date, order_id, order_total, discount_applied, course_price_at_redemption, course_price_at_redemption - discount_applied AS net_course_price,
       COALESCE(discount_applied > 0, false) AS was_discounted, CAST(CASE WHEN discount_applied = 0 THEN 0 WHEN discount_applied = course_price_at_redemption THEN 100 WHEN course_price_at_redemption > 0 THEN CAST((20000 * CAST(discount_applied * 100 AS HUGEINT) + CAST(course_price_at_redemption * 100 AS HUGEINT)) // (2 * CAST(course_price_at_redemption * 100 AS HUGEINT)) AS DECIMAL(22,0)) * 0.01 ELSE 0 END AS DECIMAL(17,2)) AS discount_percentage,
       CAST(year(redemption_date) AS INTEGER) AS redemption_year,
       CAST(month(redemption_date) AS INTEGER) AS redemption_month,
       CAST(quarter(redemption_date) AS INTEGER) AS redemption_quarter,
       CAST(dayofweek(redemption_date) + 1 AS INTEGER) AS redemption_day_of_week,
       created_at AS dbt_created_at,
       CASE WHEN discount_applied = 0 THEN 'No Discount' WHEN discount_applied = course_price_at_redemption THEN 'Free' ELSE CAST(CAST(CASE WHEN discount_applied = 0 THEN 0 WHEN discount_applied = course_price_at_redemption THEN 100 WHEN course_price_at_redemption > 0 THEN CAST((20000 * CAST(discount_applied * 100 AS HUGEINT) + CAST(course_price_at_redemption * 100 AS HUGEINT)) // (2 * CAST(course_price_at_redemption * 100 AS HUGEINT)) AS DECIMAL(22,0)) * 0.01 ELSE 0 END AS DECIMAL(17,2)) AS VARCHAR) END AS discount_label
FROM (SELECT DISTINCT * FROM raw_voucher_redemptions) r
