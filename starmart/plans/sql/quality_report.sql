-- Failures of the 59 declared tests over the raw tables and the marts (as of 2026-12-15).
WITH dim_voucher AS (
    SELECT md5(COALESCE(CAST(voucher_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS voucher_key, voucher_id, voucher_code, voucher_type, discount_type,
           discount_value, max_uses, current_uses, min_order_value, valid_from, valid_until, is_active,
           CASE WHEN is_active AND valid_until >= DATE '2026-12-15' THEN 'Active'
                WHEN is_active AND valid_until < DATE '2026-12-15' THEN 'Expired' ELSE 'Inactive' END AS voucher_status,
           CASE WHEN max_uses IS NULL THEN 'Unlimited' WHEN current_uses < max_uses THEN 'Available'
                ELSE 'Fully Redeemed' END AS availability_status,
           CAST(datediff('day', valid_from, valid_until) AS INTEGER) AS validity_days,
           CAST(datediff('day', DATE '2026-12-15', valid_until) AS INTEGER) AS days_until_expiry,
           max_uses - current_uses AS remaining_uses, updated_at AS dbt_updated_at
    FROM raw_vouchers
),
dim_course AS (
    SELECT md5(COALESCE(CAST(course_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS course_key, course_id, course_name, course_code, category, subcategory,
           instructor_name, price AS current_price, currency, duration_hours, difficulty_level, is_published,
           CASE WHEN is_published THEN 'Published' ELSE 'Draft' END AS course_status,
           CASE difficulty_level WHEN 'BEGINNER' THEN 1 WHEN 'INTERMEDIATE' THEN 2 WHEN 'ADVANCED' THEN 3 ELSE 0 END AS difficulty_sort_order, updated_at AS dbt_updated_at
    FROM raw_courses
),
dim_student AS (
    SELECT md5(COALESCE(CAST(student_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS student_key, student_id, email, first_name, last_name,
           first_name || ' ' || last_name AS full_name, country, city, registration_date, is_active,
           CAST(year(registration_date) AS INTEGER) AS registration_year,
           CAST(month(registration_date) AS INTEGER) AS registration_month,
           CASE WHEN is_active THEN 'Active' ELSE 'Inactive' END AS student_status,
           CAST(2026 - year(registration_date) AS INTEGER) AS tenure_years, created_at AS dbt_updated_at
    FROM raw_students
),
dim_date AS (
    WITH d AS (SELECT CAST(x AS DATE) AS full_date
               FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) g(x))
    SELECT md5(COALESCE(CAST(full_date AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS date_key, full_date,
           CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
           CAST(day(full_date) AS INTEGER) AS day, CAST(quarter(full_date) AS INTEGER) AS quarter,
           CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week, dayname(full_date) AS day_name,
           monthname(full_date) AS month_name, strftime(full_date, '%Y-%m') AS year_month,
           CAST(year(full_date) AS VARCHAR) || '-Q' || CAST(quarter(full_date) AS VARCHAR) AS year_quarter,
           CAST(strftime(full_date, '%U') AS INTEGER) AS week_of_year,
           CAST(dayofyear(full_date) AS INTEGER) AS day_of_year,
           'Q' || CAST(quarter(full_date) AS VARCHAR) AS fiscal_quarter,
           CASE WHEN month(full_date) <= 6 THEN 'H1' ELSE 'H2' END AS fiscal_half,
           dayofweek(full_date) IN (0, 6) AS is_weekend,
           full_date <= DATE '2026-12-15' AS is_past, full_date = DATE '2026-12-15' AS is_today,
           full_date = DATE '2026-12-15' + 1 AS is_tomorrow, full_date = DATE '2026-12-15' - 1 AS is_yesterday
    FROM d
),
fact_voucher_redemption AS (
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
    FROM raw_voucher_redemptions
),
dim_course_hierarchy_flat AS (
    WITH RECURSIVE t AS (
      SELECT category_id, category_name, parent_category_id, 1 AS level, [category_id] AS ids,
             [category_name] AS names
      FROM raw_categories WHERE parent_category_id IS NULL
      UNION ALL
      SELECT c.category_id, c.category_name, c.parent_category_id, t.level + 1,
             list_append(t.ids, c.category_id), list_append(t.names, c.category_name)
      FROM raw_categories c JOIN t ON c.parent_category_id = t.category_id)
    SELECT md5(COALESCE(CAST(c.course_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS course_hierarchy_key, c.course_id, c.course_name, c.course_code,
           COALESCE(c.subcategory_id, c.category_id) AS category_id,
           t.names[1] AS category_l1, t.names[2] AS category_l2, t.names[3] AS category_l3,
           COALESCE(t.names[1], t.names[2], t.names[3]) AS primary_category,
           c.instructor_id, c.price AS current_price, c.currency, c.duration_hours, c.difficulty_level,
           CASE c.difficulty_level WHEN 'BEGINNER' THEN 1 WHEN 'INTERMEDIATE' THEN 2 WHEN 'ADVANCED' THEN 3 ELSE 0 END
             AS difficulty_level_num,
           c.is_published, CASE WHEN c.is_published THEN 'Published' ELSE 'Draft' END AS course_status,
           c.created_at, c.updated_at AS dbt_updated_at
    FROM raw_courses c LEFT JOIN t ON t.category_id = COALESCE(c.subcategory_id, c.category_id)
),
dim_employee_recursive AS (
    WITH RECURSIVE t AS (
      SELECT employee_id, manager_id, first_name || ' ' || last_name AS full_name, 1 AS depth,
             [employee_id] AS ids, [first_name || ' ' || last_name] AS names
      FROM raw_employees WHERE manager_id IS NULL
      UNION ALL
      SELECT e.employee_id, e.manager_id, e.first_name || ' ' || e.last_name, t.depth + 1,
             list_append(t.ids, e.employee_id), list_append(t.names, e.first_name || ' ' || e.last_name)
      FROM raw_employees e JOIN t ON e.manager_id = t.employee_id)
    SELECT md5(COALESCE(CAST(e.employee_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS employee_key, e.employee_id, e.email, e.first_name, e.last_name,
           t.full_name, e.department_id, d.department_name, d.division_id, dv.division_name, e.manager_id,
           m.first_name || ' ' || m.last_name AS manager_name, m.job_title AS manager_title,
           m.department_id AS manager_department_id, e.job_title, e.hire_date, e.salary, e.is_active,
           CASE WHEN e.is_active THEN 'Active' ELSE 'Inactive' END AS employee_status,
           e.level AS org_level, CAST(t.depth AS INTEGER) AS depth,
           array_to_string(t.names, ' / ') AS hierarchy_path, array_to_string(t.ids, '->') AS path_string,
           CASE t.depth WHEN 1 THEN 'C-Level' WHEN 2 THEN 'VP/Director' WHEN 3 THEN 'Manager'
                        WHEN 4 THEN 'Senior' ELSE 'Junior' END AS level_title,
           CAST(2026 - year(e.hire_date) AS INTEGER) AS tenure_years, t.ids[1] AS root_employee_id,
           r.first_name || ' ' || r.last_name AS top_leader_name, r.job_title AS top_leader_title
    FROM t JOIN raw_employees e ON e.employee_id = t.employee_id
         LEFT JOIN raw_employees m ON m.employee_id = e.manager_id AND t.depth > 1
         LEFT JOIN raw_employees r ON r.employee_id = t.ids[1]
         LEFT JOIN raw_departments d ON d.department_id = e.department_id
         LEFT JOIN raw_divisions dv ON dv.division_id = d.division_id
)
SELECT 'raw_vouchers' AS table_name, 'voucher_id' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT voucher_id FROM raw_vouchers WHERE voucher_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'raw_vouchers' AS table_name, 'voucher_id' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM raw_vouchers WHERE voucher_id IS NULL) AS failures
UNION ALL
SELECT 'raw_courses' AS table_name, 'course_id' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT course_id FROM raw_courses WHERE course_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'raw_courses' AS table_name, 'course_id' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM raw_courses WHERE course_id IS NULL) AS failures
UNION ALL
SELECT 'raw_students' AS table_name, 'student_id' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT student_id FROM raw_students WHERE student_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'raw_students' AS table_name, 'student_id' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM raw_students WHERE student_id IS NULL) AS failures
UNION ALL
SELECT 'raw_voucher_redemptions' AS table_name, 'redemption_id' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT redemption_id FROM raw_voucher_redemptions WHERE redemption_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'raw_voucher_redemptions' AS table_name, 'redemption_id' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM raw_voucher_redemptions WHERE redemption_id IS NULL) AS failures
UNION ALL
SELECT 'raw_categories' AS table_name, 'category_id' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT category_id FROM raw_categories WHERE category_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'raw_categories' AS table_name, 'category_id' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM raw_categories WHERE category_id IS NULL) AS failures
UNION ALL
SELECT 'raw_employees' AS table_name, 'employee_id' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT employee_id FROM raw_employees WHERE employee_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'raw_employees' AS table_name, 'employee_id' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM raw_employees WHERE employee_id IS NULL) AS failures
UNION ALL
SELECT 'raw_departments' AS table_name, 'department_id' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT department_id FROM raw_departments WHERE department_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'raw_departments' AS table_name, 'department_id' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM raw_departments WHERE department_id IS NULL) AS failures
UNION ALL
SELECT 'raw_divisions' AS table_name, 'division_id' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT division_id FROM raw_divisions WHERE division_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'raw_divisions' AS table_name, 'division_id' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM raw_divisions WHERE division_id IS NULL) AS failures
UNION ALL
SELECT 'raw_vouchers' AS table_name, 'voucher_code' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT voucher_code FROM raw_vouchers WHERE voucher_code IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'raw_vouchers' AS table_name, 'voucher_code' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM raw_vouchers WHERE voucher_code IS NULL) AS failures
UNION ALL
SELECT 'dim_voucher' AS table_name, 'voucher_key' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT voucher_key FROM dim_voucher WHERE voucher_key IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'dim_voucher' AS table_name, 'voucher_key' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM dim_voucher WHERE voucher_key IS NULL) AS failures
UNION ALL
SELECT 'dim_voucher' AS table_name, 'voucher_id' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT voucher_id FROM dim_voucher WHERE voucher_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'dim_voucher' AS table_name, 'voucher_id' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM dim_voucher WHERE voucher_id IS NULL) AS failures
UNION ALL
SELECT 'dim_voucher' AS table_name, 'voucher_code' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT voucher_code FROM dim_voucher WHERE voucher_code IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'dim_voucher' AS table_name, 'voucher_code' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM dim_voucher WHERE voucher_code IS NULL) AS failures
UNION ALL
SELECT 'dim_course' AS table_name, 'course_key' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT course_key FROM dim_course WHERE course_key IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'dim_course' AS table_name, 'course_key' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM dim_course WHERE course_key IS NULL) AS failures
UNION ALL
SELECT 'dim_course' AS table_name, 'course_id' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT course_id FROM dim_course WHERE course_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'dim_course' AS table_name, 'course_id' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM dim_course WHERE course_id IS NULL) AS failures
UNION ALL
SELECT 'dim_course' AS table_name, 'course_name' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM dim_course WHERE course_name IS NULL) AS failures
UNION ALL
SELECT 'dim_student' AS table_name, 'student_key' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT student_key FROM dim_student WHERE student_key IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'dim_student' AS table_name, 'student_key' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM dim_student WHERE student_key IS NULL) AS failures
UNION ALL
SELECT 'dim_student' AS table_name, 'student_id' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT student_id FROM dim_student WHERE student_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'dim_student' AS table_name, 'student_id' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM dim_student WHERE student_id IS NULL) AS failures
UNION ALL
SELECT 'dim_student' AS table_name, 'email' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT email FROM dim_student WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'fact_voucher_redemption' AS table_name, 'voucher_redemption_key' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT voucher_redemption_key FROM fact_voucher_redemption WHERE voucher_redemption_key IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'fact_voucher_redemption' AS table_name, 'voucher_redemption_key' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM fact_voucher_redemption WHERE voucher_redemption_key IS NULL) AS failures
UNION ALL
SELECT 'fact_voucher_redemption' AS table_name, 'redemption_id' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT redemption_id FROM fact_voucher_redemption WHERE redemption_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'fact_voucher_redemption' AS table_name, 'redemption_id' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM fact_voucher_redemption WHERE redemption_id IS NULL) AS failures
UNION ALL
SELECT 'fact_voucher_redemption' AS table_name, 'discount_applied' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM fact_voucher_redemption WHERE discount_applied IS NULL) AS failures
UNION ALL
SELECT 'fact_voucher_redemption' AS table_name, 'order_total' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM fact_voucher_redemption WHERE order_total IS NULL) AS failures
UNION ALL
SELECT 'fact_voucher_redemption' AS table_name, 'voucher_key' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM fact_voucher_redemption WHERE voucher_key IS NULL) AS failures
UNION ALL
SELECT 'fact_voucher_redemption' AS table_name, 'student_key' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM fact_voucher_redemption WHERE student_key IS NULL) AS failures
UNION ALL
SELECT 'fact_voucher_redemption' AS table_name, 'course_key' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM fact_voucher_redemption WHERE course_key IS NULL) AS failures
UNION ALL
SELECT 'fact_voucher_redemption' AS table_name, 'redemption_date_key' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM fact_voucher_redemption WHERE redemption_date_key IS NULL) AS failures
UNION ALL
SELECT 'fact_voucher_redemption' AS table_name, 'voucher_key' AS column_name, 'relationships' AS rule, (SELECT COUNT(*) FROM fact_voucher_redemption c WHERE c.voucher_key IS NOT NULL AND c.voucher_key NOT IN (SELECT voucher_key FROM dim_voucher WHERE voucher_key IS NOT NULL)) AS failures
UNION ALL
SELECT 'fact_voucher_redemption' AS table_name, 'student_key' AS column_name, 'relationships' AS rule, (SELECT COUNT(*) FROM fact_voucher_redemption c WHERE c.student_key IS NOT NULL AND c.student_key NOT IN (SELECT student_key FROM dim_student WHERE student_key IS NOT NULL)) AS failures
UNION ALL
SELECT 'fact_voucher_redemption' AS table_name, 'course_key' AS column_name, 'relationships' AS rule, (SELECT COUNT(*) FROM fact_voucher_redemption c WHERE c.course_key IS NOT NULL AND c.course_key NOT IN (SELECT course_key FROM dim_course WHERE course_key IS NOT NULL)) AS failures
UNION ALL
SELECT 'fact_voucher_redemption' AS table_name, 'redemption_date_key' AS column_name, 'relationships' AS rule, (SELECT COUNT(*) FROM fact_voucher_redemption c WHERE c.redemption_date_key IS NOT NULL AND c.redemption_date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)) AS failures
UNION ALL
SELECT 'dim_date' AS table_name, 'date_key' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'dim_date' AS table_name, 'date_key' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM dim_date WHERE date_key IS NULL) AS failures
UNION ALL
SELECT 'dim_date' AS table_name, 'full_date' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT full_date FROM dim_date WHERE full_date IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'dim_course_hierarchy_flat' AS table_name, 'course_hierarchy_key' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT course_hierarchy_key FROM dim_course_hierarchy_flat WHERE course_hierarchy_key IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'dim_course_hierarchy_flat' AS table_name, 'course_hierarchy_key' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM dim_course_hierarchy_flat WHERE course_hierarchy_key IS NULL) AS failures
UNION ALL
SELECT 'dim_course_hierarchy_flat' AS table_name, 'course_id' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT course_id FROM dim_course_hierarchy_flat WHERE course_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'dim_course_hierarchy_flat' AS table_name, 'course_id' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM dim_course_hierarchy_flat WHERE course_id IS NULL) AS failures
UNION ALL
SELECT 'dim_employee_recursive' AS table_name, 'employee_key' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT employee_key FROM dim_employee_recursive WHERE employee_key IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'dim_employee_recursive' AS table_name, 'employee_key' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM dim_employee_recursive WHERE employee_key IS NULL) AS failures
UNION ALL
SELECT 'dim_employee_recursive' AS table_name, 'employee_id' AS column_name, 'unique' AS rule, (SELECT COUNT(*) FROM (SELECT employee_id FROM dim_employee_recursive WHERE employee_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL
SELECT 'dim_employee_recursive' AS table_name, 'employee_id' AS column_name, 'not_null' AS rule, (SELECT COUNT(*) FROM dim_employee_recursive WHERE employee_id IS NULL) AS failures
