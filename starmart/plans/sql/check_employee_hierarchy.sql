-- Employees no top leader reaches, with a reason.
WITH RECURSIVE t AS (
  SELECT employee_id, manager_id, first_name || ' ' || last_name AS full_name, 1 AS depth,
         [employee_id] AS ids, [first_name || ' ' || last_name] AS names
  FROM raw_employees WHERE manager_id IS NULL
  UNION ALL
  SELECT e.employee_id, e.manager_id, e.first_name || ' ' || e.last_name, t.depth + 1,
         list_append(t.ids, e.employee_id), list_append(t.names, e.first_name || ' ' || e.last_name)
  FROM raw_employees e JOIN t ON e.manager_id = t.employee_id)
SELECT e.employee_id, e.manager_id,
       CASE WHEN e.manager_id = e.employee_id THEN 'self_reference'
            WHEN m.employee_id IS NULL THEN 'missing_parent' ELSE 'unreachable' END AS reason
FROM raw_employees e LEFT JOIN raw_employees m ON m.employee_id = e.manager_id
WHERE e.employee_id NOT IN (SELECT employee_id FROM t)
