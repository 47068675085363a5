-- Reached employees in the order of their id paths; everyone below an employee follows at once.
WITH RECURSIVE t AS (
  SELECT employee_id, [employee_id] AS ids FROM raw_employees WHERE manager_id IS NULL
  UNION ALL
  SELECT e.employee_id, list_append(t.ids, e.employee_id) FROM raw_employees e JOIN t ON e.manager_id = t.employee_id),
     placed AS (SELECT *, ROW_NUMBER() OVER (ORDER BY ids) AS position FROM t),
     below AS (SELECT above AS employee_id, COUNT(*) AS n FROM (SELECT UNNEST(ids) AS above FROM t) GROUP BY above)
SELECT employee_id, CAST(len(ids) AS INTEGER), position, position + n - 1 FROM placed JOIN below USING (employee_id)
