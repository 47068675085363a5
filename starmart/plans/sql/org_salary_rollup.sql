-- Headcount, active headcount and salary of each reached employee's subtree.
WITH RECURSIVE t AS (
  SELECT employee_id, manager_id, first_name || ' ' || last_name AS full_name, 1 AS depth,
         [employee_id] AS ids, [first_name || ' ' || last_name] AS names
  FROM raw_employees WHERE manager_id IS NULL
  UNION ALL
  SELECT e.employee_id, e.manager_id, e.first_name || ' ' || e.last_name, t.depth + 1,
         list_append(t.ids, e.employee_id), list_append(t.names, e.first_name || ' ' || e.last_name)
  FROM raw_employees e JOIN t ON e.manager_id = t.employee_id),
x AS (SELECT unnest(t.ids) AS anc, e.is_active, e.salary
      FROM t JOIN raw_employees e ON e.employee_id = t.employee_id)
SELECT anc AS employee_id, COUNT(*) AS subtree_headcount,
       COUNT(*) FILTER (WHERE is_active) AS active_headcount, SUM(salary) AS subtree_salary
FROM x GROUP BY 1
