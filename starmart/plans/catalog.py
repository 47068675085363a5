"""Every job over a data folder by name, for the command line and the test suite."""

from __future__ import annotations

from starmart.plans import hierarchies, loads, marts, quality, reports, star, stored, streams

JOBS = {
    # reports
    "voucher_utilization": reports.voucher_utilization,
    "course_revenue_impact": reports.course_revenue_impact,
    "student_voucher_usage": reports.student_voucher_usage,
    "voucher_utilization_rate": reports.voucher_utilization_rate,
    "discount_effectiveness": reports.discount_effectiveness,
    "course_popularity": reports.course_popularity,
    "student_acquisition": reports.student_acquisition,
    "voucher_expiry": reports.voucher_expiry,
    "voucher_revenue_impact": reports.voucher_revenue_impact,
    "revenue_by_category_level": reports.revenue_by_category_level,
    "redemptions_by_weekday": reports.redemptions_by_weekday,
    "monthly_revenue_by_country": reports.monthly_revenue_by_country,
    "category_subtree_revenue": reports.category_subtree_revenue,
    "approx_students_per_voucher": reports.approx_students_per_voucher,
    "voucher_cap_overrun": reports.voucher_cap_overrun,
    "order_total_reconciliation": reports.order_total_reconciliation,
    # hierarchies
    "category_parents": hierarchies.category_parents,
    "category_tree": hierarchies.category_tree,
    "category_levels": hierarchies.category_levels,
    "courses_in_category_subtree": hierarchies.courses_in_category_subtree,
    "category_course_rollup": hierarchies.category_course_rollup,
    "employee_hierarchy": hierarchies.employee_hierarchy,
    "employee_descendants": hierarchies.employee_descendants,
    "employee_ancestors": hierarchies.employee_ancestors,
    "employee_depth_counts": hierarchies.employee_depth_counts,
    "org_salary_rollup": hierarchies.org_salary_rollup,
    "manager_span_of_control": hierarchies.manager_span_of_control,
    "headcount_by_division": hierarchies.headcount_by_division,
    "check_category_hierarchy": hierarchies.check_category_hierarchy,
    "check_employee_hierarchy": hierarchies.check_employee_hierarchy,
    "category_path_consistency": hierarchies.category_path_consistency,
    "employee_level_consistency": hierarchies.employee_level_consistency,
    # staging, marts and builds
    "stg_vouchers": marts.stg_vouchers,
    "stg_courses": marts.stg_courses,
    "stg_students": marts.stg_students,
    "stg_voucher_redemptions": marts.stg_voucher_redemptions,
    "stg_categories": marts.stg_categories,
    "stg_employees": marts.stg_employees,
    "stg_departments": marts.stg_departments,
    "stg_divisions": marts.stg_divisions,
    "dim_voucher": marts.dim_voucher,
    "dim_course": marts.dim_course,
    "dim_student": marts.dim_student,
    "dim_date": marts.dim_date,
    "fact_voucher_redemption": marts.fact_voucher_redemption,
    "surrogate_keys": marts.surrogate_keys,
    "dim_course_hierarchy_flat": marts.dim_course_hierarchy_flat,
    "dim_employee_recursive": marts.dim_employee_recursive,
    "build_star_schema": marts.build_star_schema,
    "publish_fact_voucher_redemption": marts.publish_fact_voucher_redemption,
    # quality
    "check_unique": quality.check_unique,
    "check_not_null": quality.check_not_null,
    "check_relationships": quality.check_relationships,
    "check_accepted_values": quality.check_accepted_values,
    "check_column_bounds": quality.check_column_bounds,
    "student_email_conflicts": quality.student_email_conflicts,
    "quality_report": quality.quality_report,
    "quarantine_redemptions": quality.quarantine_redemptions,
    "voucher_validity_violations": quality.voucher_validity_violations,
    # loads
    "append_redemption_batch": loads.append_redemption_batch,
    "assign_redemption_ids": loads.assign_redemption_ids,
    "load_redemption_batch": loads.load_redemption_batch,
    "apply_voucher_changes": loads.apply_voucher_changes,
    # streams
    "stream_fact_voucher_redemption": streams.stream_fact_voucher_redemption,
    "stream_daily_redemption_totals": streams.stream_daily_redemption_totals,
    "stream_voucher_usage": streams.stream_voucher_usage,
    "stream_buying_spells": streams.stream_buying_spells,
    "stream_sales_after_voucher_change": streams.stream_sales_after_voucher_change,
    # stored marts, history and further checks
    "star_voucher_utilization": star.star_voucher_utilization,
    "star_course_revenue_impact": star.star_course_revenue_impact,
    "star_student_voucher_usage": star.star_student_voucher_usage,
    "star_sales_cube": star.star_sales_cube,
    "dim_voucher_history": marts.dim_voucher_history,
    "discount_recompute_mismatch": quality.discount_recompute_mismatch,
    "source_constraint_report": quality.source_constraint_report,
    "voucher_monthly_snapshot": reports.voucher_monthly_snapshot,
    "month_close_restatement": reports.month_close_restatement,
    "courses_bought_together": reports.courses_bought_together,
    "merge_duplicate_students": loads.merge_duplicate_students,
    "refresh_star_schema": loads.refresh_star_schema,
    "dim_course_history": marts.dim_course_history,
    "late_redemption_alerts": reports.late_redemption_alerts,
    "peak_valid_vouchers": reports.peak_valid_vouchers,
    "redemption_voucher_terms": reports.redemption_voucher_terms,
    "employee_subtree_ranges": hierarchies.employee_subtree_ranges,
    "recategorise_revenue": loads.recategorise_revenue,
    "returning_students": stored.returning_students,
    "price_discount_quantiles": stored.price_discount_quantiles,
    "publish_tested_marts": stored.publish_tested_marts,
    "erase_closed_accounts": stored.erase_closed_accounts,
}
