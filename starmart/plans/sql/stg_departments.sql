-- The declared columns of raw_departments.
SELECT department_id, department_name, division_id, created_at FROM raw_departments
