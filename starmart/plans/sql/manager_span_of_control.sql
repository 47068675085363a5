-- Direct reports per existing manager, links as stored, self-links excluded.
SELECT m.employee_id, COUNT(*) AS direct_reports,
       COUNT(*) FILTER (WHERE e.is_active) AS active_direct_reports
FROM raw_employees e JOIN raw_employees m ON e.manager_id = m.employee_id
WHERE e.employee_id <> e.manager_id
GROUP BY 1
