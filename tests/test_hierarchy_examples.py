"""Worked examples of the category and staff trees, and a deliberately damaged forest."""

from __future__ import annotations

import datetime as dt


from starmart.operators import hierarchy as hier
from starmart.operators.trees import walk_down, walk_up
from tests.helpers import money, table

AS_OF = dt.date(2026, 12, 15)

CATEGORIES = [  # id, name, parent, stored path
    (1, "IT", None, "/1/"), (2, "Programming", 1, "/1/2/"), (3, "Python", 2, "/1/2/3/"),
    (4, "Java", 2, "/1/2/4/"), (5, "Business", None, "/5/"), (6, "Marketing", 5, "/5/6/"),
    (7, "Digital Marketing", 6, "/5/6/7/"),
]


def _categories(spark):
    return table(spark, "raw_categories", [
        dict(category_id=i, category_name=n, parent_category_id=p, level=p and 2 or 1, path=path)
        for i, n, p, path in CATEGORIES])


def _courses(spark, extra=()):
    rows = [dict(course_id=1, course_name="Python Basics", course_code="C1", category="IT",
                 instructor_name="A", price=money(99.99), currency="USD", duration_hours=10,
                 difficulty_level="BEGINNER", is_published=True, subcategory_id=3, instructor_id=1),
            dict(course_id=2, course_name="Java Basics", course_code="C2", category="IT",
                 instructor_name="B", price=money(149.99), currency="USD", duration_hours=10,
                 difficulty_level="INTERMEDIATE", is_published=True, subcategory_id=4,
                 instructor_id=2),
            dict(course_id=3, course_name="Digital Marketing", course_code="C3",
                 category="Business", instructor_name="C", price=money(79.99), currency="USD",
                 duration_hours=10, difficulty_level="ADVANCED", is_published=False,
                 subcategory_id=7, instructor_id=3)]
    return table(spark, "raw_courses", rows + list(extra))


def test_flattened_course_levels(spark):
    uncategorised = dict(course_id=4, course_name="Loose", course_code="C4", category="x",
                         instructor_name="D", price=money(1), currency="USD", duration_hours=1,
                         difficulty_level="EXPERT", is_published=False, instructor_id=4)
    flat = hier.dim_course_hierarchy_flat(_courses(spark, [uncategorised]), _categories(spark))
    got = {r["course_id"]: (r["category_l1"], r["category_l2"], r["category_l3"],
                            r["primary_category"], r["difficulty_level_num"])
           for r in flat.collect()}
    assert got == {1: ("IT", "Programming", "Python", "IT", 1),
                   2: ("IT", "Programming", "Java", "IT", 2),
                   3: ("Business", "Marketing", "Digital Marketing", "Business", 3),
                   4: (None, None, None, None, 0)}


def test_subtree_by_stored_path_prefix(spark):
    got = hier.courses_in_category_subtree(_courses(spark), _categories(spark), "/1/")
    assert sorted(r["course_id"] for r in got.collect()) == [1, 2]


def test_category_tree_levels_and_rollup(spark):
    tree = {r["category_id"]: (r["level"], r["path_names"])
            for r in hier.category_tree(_categories(spark)).collect()}
    assert tree[7] == (3, "Business / Marketing / Digital Marketing")
    roll = {r["category_id"]: (r["direct_courses"], r["subtree_courses"]) for r in
            hier.category_course_rollup(_courses(spark), _categories(spark)).collect()}
    assert roll[1] == (0, 2) and roll[2] == (0, 2) and roll[3] == (1, 1) and roll[5] == (0, 1)


EMPLOYEES = [  # id, first, last, department, manager, stored level
    (1, "John", "CEO", 1, None, 1), (2, "Jane", "VP Engineering", 1, 1, 2),
    (3, "Bob", "VP Sales", 2, 1, 2), (4, "Alice", "Engineering Manager", 1, 2, 3),
    (5, "Charlie", "Senior Developer", 1, 4, 4), (6, "Diana", "Junior Developer", 1, 4, 5),
    (7, "Eve", "Sales Manager", 2, 3, 3), (8, "Frank", "Account Executive", 2, 7, 4),
]


def _employees(spark, rows=EMPLOYEES):
    return table(spark, "raw_employees", [
        dict(employee_id=i, email=f"e{i}@x", first_name=f, last_name=l, department_id=d,
             manager_id=m, job_title=f"{l}", hire_date=dt.date(2020, 1, 1), salary=money(1000 * i),
             is_active=i != 3, level=lv) for i, f, l, d, m, lv in rows])


def test_employee_dimension_worked_example(spark):
    deps = table(spark, "raw_departments", [
        dict(department_id=1, department_name="Engineering", division_id=1),
        dict(department_id=2, department_name="Sales", division_id=2)])
    divs = table(spark, "raw_divisions", [dict(division_id=1, division_name="Technology"),
                                          dict(division_id=2, division_name="Sales")])
    dim = {r["employee_id"]: r for r in
           hier.dim_employee_recursive(_employees(spark), deps, divs, AS_OF).collect()}
    expect = {1: (1, "1", "C-Level"), 2: (2, "1->2", "VP/Director"), 3: (2, "1->3", "VP/Director"),
              4: (3, "1->2->4", "Manager"), 5: (4, "1->2->4->5", "Senior"),
              6: (4, "1->2->4->6", "Senior"), 7: (3, "1->3->7", "Manager"),
              8: (4, "1->3->7->8", "Senior")}
    assert {i: (r["depth"], r["path_string"], r["level_title"]) for i, r in dim.items()} == expect
    assert dim[6]["org_level"] == 5
    assert dim[2]["hierarchy_path"] == "John CEO / Jane VP Engineering"
    assert {r["top_leader_name"] for r in dim.values()} == {"John CEO"}
    assert dim[1]["manager_name"] is None and dim[4]["manager_name"] == "Jane VP Engineering"
    assert dim[8]["division_name"] == "Sales" and dim[5]["department_name"] == "Engineering"
    assert dim[1]["tenure_years"] == 6


def test_descendants_ancestors_and_depth_counts(spark):
    e = _employees(spark)
    assert sorted(r["employee_id"] for r in hier.employee_descendants(e, 2).collect()) == [2, 4, 5, 6]
    assert sorted(r["employee_id"] for r in hier.employee_descendants(e, 1).collect()) == list(range(1, 9))
    up = [(r["employee_id"], r["level"]) for r in hier.employee_ancestors(e, 5).collect()]
    assert up == [(5, 1), (4, 2), (2, 3), (1, 4)]
    counts = [(r["depth"], r["employee_count"]) for r in hier.employee_depth_counts(e).collect()]
    assert counts == [(1, 1), (2, 2), (3, 2), (4, 3)]
    roll = {r["employee_id"]: r for r in hier.org_salary_rollup(e).collect()}
    assert roll[1]["subtree_headcount"] == 8 and roll[1]["active_headcount"] == 7
    assert roll[4]["subtree_headcount"] == 3 and roll[8]["subtree_headcount"] == 1


DAMAGED = [(1, None), (2, 1), (11, None), (12, 11), (20, 20), (30, 31), (31, 30), (32, 31),
           (40, 99)]


def _forest(spark, pairs=DAMAGED):
    return _employees(spark, [(i, "F", f"L{i}", 1, p, 1) for i, p in pairs])


def test_damaged_forest(spark):
    e = _forest(spark)
    reached = sorted(r["employee_id"] for r in hier.employee_hierarchy(e).collect())
    assert reached == [1, 2, 11, 12]
    assert sorted(r["employee_id"] for r in hier.employee_descendants(e, 1).collect()) == [1, 2]
    reasons = {r["employee_id"]: r["reason"] for r in hier.check_employee_hierarchy(e).collect()}
    assert reasons == {20: "self_reference", 40: "missing_parent", 30: "unreachable",
                       31: "unreachable", 32: "unreachable"}
    for node in (20, 30, 32, 40, 999):
        assert hier.employee_descendants(e, node).count() == 0
    sub = {r["employee_id"]: (r["depth"], r["path_string"])
           for r in hier.employee_descendants(e, 11).collect()}
    assert sub == {11: (1, "11"), 12: (2, "11->12")}
    up = [r["employee_id"] for r in hier.employee_ancestors(e, 32).collect()]
    assert up == [32, 31, 30]
    assert hier.employee_ancestors(e, 999).count() == 0
    spans = {r["employee_id"]: r["direct_reports"] for r in hier.manager_span_of_control(e).collect()}
    assert spans == {1: 1, 11: 1, 30: 1, 31: 2}


def test_generic_hierarchy_check(spark):
    nodes = spark.createDataFrame(DAMAGED, "id long, parent long")
    got = {r["id"]: r["reason"] for r in hier.check_hierarchy(nodes, "id", "parent").collect()}
    assert got == {20: "self_reference", 40: "missing_parent", 30: "unreachable",
                   31: "unreachable", 32: "unreachable"}


def test_root_attributes_and_shuffled_levels(spark):
    chain = [(1, None)] + [(i, i // 2) for i in range(2, 40)]
    nodes = spark.createDataFrame(chain, "id long, parent long")
    cols = ["id", "depth", "root_id", "parent_id", "root_parent"]

    def walk():
        walked = walk_down(nodes, "id", "parent", root_attrs=["parent"], parent_attrs=["id"])
        return sorted(map(tuple, walked.select(*cols).collect()))

    rows = walk()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert rows == walk()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert all(r[2] == 1 and r[4] is None for r in rows)
    assert dict((r[0], r[3]) for r in rows)[5] == 2


def test_empty_tree(spark):
    e = _employees(spark, [])
    assert hier.employee_hierarchy(e).count() == 0
    assert hier.check_employee_hierarchy(e).count() == 0


def test_long_chains_have_no_limit(spark):
    chain = [(1, None)] + [(i, i - 1) for i in range(2, 71)]
    nodes = spark.createDataFrame(chain, "id long, parent long").coalesce(1)
    assert walk_down(nodes, "id", "parent").count() == 70


def test_repeated_ids_are_walked_and_loops_through_them_end(spark):
    # Id 1 is a root in one row and its own grandchild in another; id 3 comes twice.
    rows = [(1, None), (2, 1), (1, 3), (3, 2), (3, 2), (4, 3)]
    nodes = spark.createDataFrame(rows, "id long, parent long").coalesce(1)
    got = sorted((r["id"], r["depth"]) for r in walk_down(nodes, "id", "parent").collect())
    assert got == [(1, 1), (2, 2), (3, 3), (3, 3), (4, 4)]
    up = walk_up(nodes.distinct(), "id", "parent", [4]).orderBy("level", "id").collect()
    assert {r["id"] for r in up} == {1, 2, 3, 4}
