-- Values outside their declared domains.
SELECT 'raw_vouchers' AS table_name, voucher_id AS row_id, 'voucher_type' AS column_name, voucher_type AS value
FROM raw_vouchers WHERE voucher_type IS NOT NULL AND voucher_type NOT IN ('SINGLE_USE', 'MULTI_USE', 'UNLIMITED')
UNION ALL
SELECT 'raw_vouchers' AS table_name, voucher_id AS row_id, 'discount_type' AS column_name, discount_type AS value
FROM raw_vouchers WHERE discount_type IS NOT NULL AND discount_type NOT IN ('PERCENTAGE', 'FIXED_AMOUNT', 'FREE')
UNION ALL
SELECT 'raw_courses' AS table_name, course_id AS row_id, 'difficulty_level' AS column_name, difficulty_level AS value
FROM raw_courses WHERE difficulty_level IS NOT NULL AND difficulty_level NOT IN ('BEGINNER', 'INTERMEDIATE', 'ADVANCED')
