-- Values too long or too large for their declared columns.
SELECT 'raw_vouchers' AS table_name, 'voucher_code' AS column_name, voucher_id AS row_id, CAST(length(voucher_code) AS INTEGER) AS value_length FROM raw_vouchers WHERE length(voucher_code) > 50
UNION ALL
SELECT 'raw_vouchers', 'discount_value', voucher_id, CAST(NULL AS INTEGER) FROM raw_vouchers WHERE abs(discount_value) >= 100000000
UNION ALL
SELECT 'raw_vouchers', 'min_order_value', voucher_id, CAST(NULL AS INTEGER) FROM raw_vouchers WHERE abs(min_order_value) >= 100000000
UNION ALL
SELECT 'raw_courses' AS table_name, 'course_name' AS column_name, course_id AS row_id, CAST(length(course_name) AS INTEGER) AS value_length FROM raw_courses WHERE length(course_name) > 255
UNION ALL
SELECT 'raw_courses' AS table_name, 'course_code' AS column_name, course_id AS row_id, CAST(length(course_code) AS INTEGER) AS value_length FROM raw_courses WHERE length(course_code) > 50
UNION ALL
SELECT 'raw_courses' AS table_name, 'category' AS column_name, course_id AS row_id, CAST(length(category) AS INTEGER) AS value_length FROM raw_courses WHERE length(category) > 100
UNION ALL
SELECT 'raw_courses' AS table_name, 'subcategory' AS column_name, course_id AS row_id, CAST(length(subcategory) AS INTEGER) AS value_length FROM raw_courses WHERE length(subcategory) > 100
UNION ALL
SELECT 'raw_courses' AS table_name, 'instructor_name' AS column_name, course_id AS row_id, CAST(length(instructor_name) AS INTEGER) AS value_length FROM raw_courses WHERE length(instructor_name) > 255
UNION ALL
SELECT 'raw_courses' AS table_name, 'currency' AS column_name, course_id AS row_id, CAST(length(currency) AS INTEGER) AS value_length FROM raw_courses WHERE length(currency) > 3
UNION ALL
SELECT 'raw_courses', 'price', course_id, CAST(NULL AS INTEGER) FROM raw_courses WHERE abs(price) >= 100000000
UNION ALL
SELECT 'raw_students' AS table_name, 'email' AS column_name, student_id AS row_id, CAST(length(email) AS INTEGER) AS value_length FROM raw_students WHERE length(email) > 255
UNION ALL
SELECT 'raw_students' AS table_name, 'first_name' AS column_name, student_id AS row_id, CAST(length(first_name) AS INTEGER) AS value_length FROM raw_students WHERE length(first_name) > 100
UNION ALL
SELECT 'raw_students' AS table_name, 'last_name' AS column_name, student_id AS row_id, CAST(length(last_name) AS INTEGER) AS value_length FROM raw_students WHERE length(last_name) > 100
UNION ALL
SELECT 'raw_students' AS table_name, 'country' AS column_name, student_id AS row_id, CAST(length(country) AS INTEGER) AS value_length FROM raw_students WHERE length(country) > 100
UNION ALL
SELECT 'raw_students' AS table_name, 'city' AS column_name, student_id AS row_id, CAST(length(city) AS INTEGER) AS value_length FROM raw_students WHERE length(city) > 100
UNION ALL
SELECT 'raw_voucher_redemptions', 'order_total', redemption_id, CAST(NULL AS INTEGER) FROM raw_voucher_redemptions WHERE abs(order_total) >= 100000000
UNION ALL
SELECT 'raw_voucher_redemptions', 'discount_applied', redemption_id, CAST(NULL AS INTEGER) FROM raw_voucher_redemptions WHERE abs(discount_applied) >= 100000000
UNION ALL
SELECT 'raw_voucher_redemptions', 'course_price_at_redemption', redemption_id, CAST(NULL AS INTEGER) FROM raw_voucher_redemptions WHERE abs(course_price_at_redemption) >= 100000000
UNION ALL
SELECT 'raw_categories' AS table_name, 'category_name' AS column_name, category_id AS row_id, CAST(length(category_name) AS INTEGER) AS value_length FROM raw_categories WHERE length(category_name) > 100
UNION ALL
SELECT 'raw_categories' AS table_name, 'path' AS column_name, category_id AS row_id, CAST(length(path) AS INTEGER) AS value_length FROM raw_categories WHERE length(path) > 500
UNION ALL
SELECT 'raw_employees' AS table_name, 'email' AS column_name, employee_id AS row_id, CAST(length(email) AS INTEGER) AS value_length FROM raw_employees WHERE length(email) > 255
UNION ALL
SELECT 'raw_employees' AS table_name, 'first_name' AS column_name, employee_id AS row_id, CAST(length(first_name) AS INTEGER) AS value_length FROM raw_employees WHERE length(first_name) > 100
UNION ALL
SELECT 'raw_employees' AS table_name, 'last_name' AS column_name, employee_id AS row_id, CAST(length(last_name) AS INTEGER) AS value_length FROM raw_employees WHERE length(last_name) > 100
UNION ALL
SELECT 'raw_employees' AS table_name, 'job_title' AS column_name, employee_id AS row_id, CAST(length(job_title) AS INTEGER) AS value_length FROM raw_employees WHERE length(job_title) > 100
UNION ALL
SELECT 'raw_employees', 'salary', employee_id, CAST(NULL AS INTEGER) FROM raw_employees WHERE abs(salary) >= 10000000000
UNION ALL
SELECT 'raw_departments' AS table_name, 'department_name' AS column_name, department_id AS row_id, CAST(length(department_name) AS INTEGER) AS value_length FROM raw_departments WHERE length(department_name) > 100
UNION ALL
SELECT 'raw_divisions' AS table_name, 'division_name' AS column_name, division_id AS row_id, CAST(length(division_name) AS INTEGER) AS value_length FROM raw_divisions WHERE length(division_name) > 100
