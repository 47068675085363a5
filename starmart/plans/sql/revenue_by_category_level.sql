-- Redemptions, gross revenue and discounts by the first two category levels.
WITH RECURSIVE t AS (
  SELECT category_id, category_name, parent_category_id, 1 AS level, [category_id] AS ids,
         [category_name] AS names
  FROM raw_categories WHERE parent_category_id IS NULL
  UNION ALL
  SELECT c.category_id, c.category_name, c.parent_category_id, t.level + 1,
         list_append(t.ids, c.category_id), list_append(t.names, c.category_name)
  FROM raw_categories c JOIN t ON c.parent_category_id = t.category_id),
r AS (SELECT * FROM (SELECT DISTINCT * FROM raw_voucher_redemptions) x)
SELECT t.names[1] AS category_l1, t.names[2] AS category_l2, COUNT(*) AS redemptions,
       SUM(r.course_price_at_redemption) AS gross_revenue, SUM(r.discount_applied) AS total_discount
FROM r JOIN raw_courses c ON r.course_id = c.course_id
     LEFT JOIN t ON t.category_id = COALESCE(c.subcategory_id, c.category_id)
GROUP BY 1, 2
