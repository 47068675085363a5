-- Headcount, active headcount and salary per division and level title.
WITH RECURSIVE t AS (
  SELECT employee_id, manager_id, first_name || ' ' || last_name AS full_name, 1 AS depth,
         [employee_id] AS ids, [first_name || ' ' || last_name] AS names
  FROM raw_employees WHERE manager_id IS NULL
  UNION ALL
  SELECT e.employee_id, e.manager_id, e.first_name || ' ' || e.last_name, t.depth + 1,
         list_append(t.ids, e.employee_id), list_append(t.names, e.first_name || ' ' || e.last_name)
  FROM raw_employees e JOIN t ON e.manager_id = t.employee_id)
SELECT dv.division_name,
       CASE t.depth WHEN 1 THEN 'C-Level' WHEN 2 THEN 'VP/Director' WHEN 3 THEN 'Manager'
                    WHEN 4 THEN 'Senior' ELSE 'Junior' END AS level_title,
       COUNT(*) AS employees, COUNT(*) FILTER (WHERE e.is_active) AS active_employees,
       SUM(e.salary) AS total_salary
FROM t JOIN raw_employees e ON e.employee_id = t.employee_id
     LEFT JOIN raw_departments d ON d.department_id = e.department_id
     LEFT JOIN raw_divisions dv ON dv.division_id = d.division_id
GROUP BY 1, 2
