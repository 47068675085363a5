-- Orphan foreign keys over the seven declared relationships.
SELECT 'raw_voucher_redemptions' AS child_table, 'voucher_id' AS child_column, x.redemption_id AS row_id, x.voucher_id AS missing_id
FROM raw_voucher_redemptions x WHERE x.voucher_id IS NOT NULL AND x.voucher_id NOT IN (SELECT voucher_id FROM raw_vouchers WHERE voucher_id IS NOT NULL)
UNION ALL
SELECT 'raw_voucher_redemptions' AS child_table, 'student_id' AS child_column, x.redemption_id AS row_id, x.student_id AS missing_id
FROM raw_voucher_redemptions x WHERE x.student_id IS NOT NULL AND x.student_id NOT IN (SELECT student_id FROM raw_students WHERE student_id IS NOT NULL)
UNION ALL
SELECT 'raw_voucher_redemptions' AS child_table, 'course_id' AS child_column, x.redemption_id AS row_id, x.course_id AS missing_id
FROM raw_voucher_redemptions x WHERE x.course_id IS NOT NULL AND x.course_id NOT IN (SELECT course_id FROM raw_courses WHERE course_id IS NOT NULL)
UNION ALL
SELECT 'raw_categories' AS child_table, 'parent_category_id' AS child_column, x.category_id AS row_id, x.parent_category_id AS missing_id
FROM raw_categories x WHERE x.parent_category_id IS NOT NULL AND x.parent_category_id NOT IN (SELECT category_id FROM raw_categories WHERE category_id IS NOT NULL)
UNION ALL
SELECT 'raw_departments' AS child_table, 'division_id' AS child_column, x.department_id AS row_id, x.division_id AS missing_id
FROM raw_departments x WHERE x.division_id IS NOT NULL AND x.division_id NOT IN (SELECT division_id FROM raw_divisions WHERE division_id IS NOT NULL)
UNION ALL
SELECT 'raw_employees' AS child_table, 'department_id' AS child_column, x.employee_id AS row_id, x.department_id AS missing_id
FROM raw_employees x WHERE x.department_id IS NOT NULL AND x.department_id NOT IN (SELECT department_id FROM raw_departments WHERE department_id IS NOT NULL)
UNION ALL
SELECT 'raw_employees' AS child_table, 'manager_id' AS child_column, x.employee_id AS row_id, x.manager_id AS missing_id
FROM raw_employees x WHERE x.manager_id IS NOT NULL AND x.manager_id NOT IN (SELECT employee_id FROM raw_employees WHERE employee_id IS NOT NULL)
