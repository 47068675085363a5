-- The management chain of employee 40, stopping at a missing link or a repeat.
WITH RECURSIVE u AS (
  SELECT employee_id, first_name || ' ' || last_name AS full_name, manager_id, 1 AS level,
         [employee_id] AS seen
  FROM raw_employees WHERE employee_id = 40
  UNION ALL
  SELECT e.employee_id, e.first_name || ' ' || e.last_name, e.manager_id, u.level + 1,
         list_append(u.seen, e.employee_id)
  FROM raw_employees e JOIN u ON e.employee_id = u.manager_id
  WHERE NOT list_contains(u.seen, e.employee_id))
SELECT employee_id, full_name, manager_id, CAST(level AS INTEGER) AS level FROM u ORDER BY level
