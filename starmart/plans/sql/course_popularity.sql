-- Redemptions per voucher type and course with a dense rank within the type.
WITH c AS (
  SELECT v.voucher_type, r.course_id, co.course_name, COUNT(*) AS redemptions
  FROM (SELECT DISTINCT * FROM raw_voucher_redemptions) r JOIN raw_vouchers v ON r.voucher_id = v.voucher_id
       JOIN raw_courses co ON r.course_id = co.course_id
  GROUP BY 1, 2, 3)
SELECT voucher_type, course_id, course_name, redemptions,
       CAST(DENSE_RANK() OVER (PARTITION BY voucher_type ORDER BY redemptions DESC) AS INTEGER)
         AS popularity_rank
FROM c
