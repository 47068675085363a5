-- Final per-day totals of the redemption stream over distinct rows.
SELECT redemption_date, COUNT(*) AS redemptions, SUM(course_price_at_redemption) AS gross_revenue,
       SUM(discount_applied) AS total_discount
FROM (SELECT DISTINCT * FROM raw_voucher_redemptions) r
GROUP BY 1
