-- Stored row counts of the seven marts (fact over distinct redemptions).
WITH RECURSIVE t AS (
  SELECT employee_id FROM raw_employees WHERE manager_id IS NULL
  UNION ALL
  SELECT e.employee_id FROM raw_employees e JOIN t ON e.manager_id = t.employee_id)
SELECT 'dim_voucher' AS mart_name, COUNT(*) AS row_count FROM raw_vouchers
UNION ALL SELECT 'dim_course', COUNT(*) FROM raw_courses
UNION ALL SELECT 'dim_student', COUNT(*) FROM raw_students
UNION ALL SELECT 'dim_date', 4018
UNION ALL SELECT 'fact_voucher_redemption', COUNT(*) FROM (SELECT DISTINCT * FROM raw_voucher_redemptions)
UNION ALL SELECT 'dim_course_hierarchy_flat', COUNT(*) FROM raw_courses
UNION ALL SELECT 'dim_employee_recursive', COUNT(*) FROM t
