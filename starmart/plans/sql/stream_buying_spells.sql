-- Spells of buying: a redemption more than 30 days after the student's one before starts a new spell.
WITH r AS (SELECT *, COALESCE(redemption_date - LAG(redemption_date) OVER w > 30, TRUE) AS starts
           FROM (SELECT DISTINCT redemption_id, student_id, redemption_date, course_price_at_redemption FROM raw_voucher_redemptions)
           WINDOW w AS (PARTITION BY student_id ORDER BY redemption_date, redemption_id)),
     s AS (SELECT *, SUM(CAST(starts AS INT)) OVER (PARTITION BY student_id ORDER BY redemption_date, redemption_id) AS spell FROM r)
SELECT student_id, MIN(redemption_date), MAX(redemption_date), COUNT(*), SUM(course_price_at_redemption) FROM s GROUP BY student_id, spell
