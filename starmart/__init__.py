"""starmart: a PySpark library that builds and queries a voucher-redemption star schema.

Raw extracts of an online-course shop (vouchers, courses, students, redemptions, course
categories and the staff chart) are staged with declared schemas, turned into dimensions,
a redemption fact and a calendar, flattened and walked as hierarchies, summarised into
reports and checked by data-quality rules. Every step is a DataFrame transformation, so
Catalyst plans it and the cluster runs it; nothing passes whole through the Spark driver.

Layout:

- ``sources``: declared schemas, reading raw tables, staging views and table sinks.
- ``functions``: column expressions (surrogate keys, calendar parts, rounded ratios).
- ``operators``: DataFrame -> DataFrame building blocks (dimensions, fact, hierarchy
  walks, reports, quality checks, batch loading).
- ``streaming``: Structured Streaming versions of the fact build and running totals.
- ``plans``: whole jobs that read the raw tables from a folder and run an operator chain.
"""

__version__ = "0.1.0"
