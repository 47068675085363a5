"""Category and organisation hierarchies: parents, walks, flattened levels, rollups.

Categories hang from roots through ``parent_category_id``; employees through
``manager_id``. Walks (see ``trees``) compute depth and root-first paths from the
links, ignoring the stored ``level`` and ``path``; stored paths are used only where a
query selects a subtree by stored path prefix.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import surrogate_key
from starmart.operators.dimensions import _date, course_status, difficulty_rank, full_name
from starmart.operators.trees import subtree_totals, unreached_nodes, walk_down, walk_up

NAME_SEPARATOR = " / "
ID_SEPARATOR = "->"


# ---------------------------------------------------------------- categories

def category_parents(categories: DataFrame) -> DataFrame:
    """Each category with the name of its direct parent (null for roots and unknown parents)."""
    c = categories.select("category_id", "category_name", "parent_category_id")
    p = categories.select(F.col("category_id").alias("_pid"),
                          F.col("category_name").alias("parent_category_name"))
    return c.join(p, c["parent_category_id"] == p["_pid"], "left").select(
        "category_id", "category_name", "parent_category_id", "parent_category_name")


def walk_categories(categories: DataFrame) -> DataFrame:
    """Reached categories with ``depth``, ``path_ids`` and ``path_labels`` (names)."""
    return walk_down(categories, "category_id", "parent_category_id", "category_name",
                     keep=["category_name"])


def category_tree(categories: DataFrame) -> DataFrame:
    """Reached categories with computed ``level`` and root-to-self ``path_names``."""
    w = walk_categories(categories)
    return w.select("category_id", "category_name", "parent_category_id",
                    F.col("depth").alias("level"),
                    F.array_join("path_labels", NAME_SEPARATOR).alias("path_names"))


def level_columns(path_labels: str = "path_labels", levels: int = 3, prefix: str = "category_l"):
    """The first ``levels`` names of a root-first chain as columns; null beyond its length."""
    return [F.try_element_at(F.col(path_labels), F.lit(i)).alias(f"{prefix}{i}")
            for i in range(1, levels + 1)]


def category_levels(categories: DataFrame, levels: int = 3,
                    walked: DataFrame | None = None) -> DataFrame:
    """One row per reached category with its chain spread over ``category_l1..lN``."""
    w = walked if walked is not None else walk_categories(categories)
    return w.select("category_id", *level_columns("path_labels", levels))


def course_node(courses: DataFrame) -> F.Column:
    """The category a course hangs from: its subcategory id, else its category id."""
    return F.coalesce(F.col("subcategory_id"), F.col("category_id"))


def dim_course_hierarchy_flat(courses: DataFrame, categories: DataFrame,
                              levels: DataFrame | None = None) -> DataFrame:
    """Every course with its first three category levels from the root and a primary category."""
    lv = levels if levels is not None else category_levels(categories)
    lv = lv.select(F.col("category_id").alias("_node"), "category_l1", "category_l2",
                   "category_l3")
    c = courses.withColumn("_cnode", course_node(courses))
    j = c.join(lv, c["_cnode"] == lv["_node"], "left")
    return j.select(
        surrogate_key("course_id").alias("course_hierarchy_key"),
        "course_id", "course_name", "course_code",
        F.col("_cnode").alias("category_id"),
        "category_l1", "category_l2", "category_l3",
        F.coalesce("category_l1", "category_l2", "category_l3").alias("primary_category"),
        "instructor_id", F.col("price").alias("current_price"), "currency", "duration_hours",
        "difficulty_level", difficulty_rank(F.col("difficulty_level")).alias("difficulty_level_num"),
        "is_published", course_status(F.col("is_published")).alias("course_status"),
        "created_at", F.col("updated_at").alias("dbt_updated_at"),
    )


def courses_in_category_subtree(courses: DataFrame, categories: DataFrame,
                                prefix: str) -> DataFrame:
    """Courses whose node is a category whose stored path starts with ``prefix`` (exact text).

    Stored paths are trusted as they are. The prefix filter is pushed to the category
    scan; courses are then semi-joined, so no course row is repeated.
    """
    matching = categories.filter(F.col("path").startswith(prefix)).select(
        F.col("category_id").alias("_node"))
    c = courses.select("course_id", "course_name", course_node(courses).alias("category_id"))
    return c.join(matching, c["category_id"] == matching["_node"], "left_semi")


def category_course_rollup(courses: DataFrame, categories: DataFrame,
                           walked: DataFrame | None = None) -> DataFrame:
    """Per reached category: courses filed directly under it and anywhere in its subtree."""
    w = walked if walked is not None else walk_categories(categories)
    direct = (courses.select(course_node(courses).alias("category_id"))
              .filter(F.col("category_id").isNotNull())
              .groupBy("category_id").agg(F.count(F.lit(1)).alias("direct_courses")))
    placed = w.select("category_id", "path_ids").join(direct, "category_id", "inner")
    subtree = subtree_totals(placed, "category_id",
                             {"subtree_courses": F.sum("direct_courses")})
    return (w.select("category_id", "category_name", F.col("depth").alias("level"))
            .join(direct, "category_id", "left")
            .join(subtree, "category_id", "left")
            .select("category_id", "category_name", "level",
                    F.coalesce("direct_courses", F.lit(0)).cast("long").alias("direct_courses"),
                    F.coalesce("subtree_courses", F.lit(0)).cast("long").alias("subtree_courses")))


def check_hierarchy(df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Rows of any adjacency-list tree that no root reaches, each with one reason.

    Reasons: ``self_reference``, ``missing_parent``, else ``unreachable`` (loops and
    everything below a broken row).
    """
    reached = walk_down(df, id_col, parent_col)
    return unreached_nodes(df, reached, id_col, parent_col)


def check_category_hierarchy(categories: DataFrame,
                             walked: DataFrame | None = None) -> DataFrame:
    """Categories no root reaches, with reason self_reference / missing_parent / unreachable."""
    w = walked if walked is not None else walk_categories(categories)
    return unreached_nodes(categories, w, "category_id", "parent_category_id")


def category_path_consistency(categories: DataFrame,
                              walked: DataFrame | None = None) -> DataFrame:
    """Reached categories whose stored level or stored id path differ from the computed ones."""
    w = walked if walked is not None else walk_categories(categories)
    computed_path = F.concat(
        F.lit("/"), F.array_join(F.transform("path_ids", lambda x: x.cast("string")), "/"),
        F.lit("/"))
    stored = categories.select("category_id", F.col("level").alias("stored_level"),
                               F.col("path").alias("stored_path"))
    comp = w.select("category_id", F.col("depth").alias("computed_level"),
                    computed_path.alias("computed_path"))
    j = comp.join(stored, "category_id", "inner")
    differs = (~F.col("stored_level").eqNullSafe(F.col("computed_level"))
               | ~F.col("stored_path").eqNullSafe(F.col("computed_path")))
    return j.filter(differs).select("category_id", "stored_level", "computed_level",
                                    "stored_path", "computed_path")


# ---------------------------------------------------------------- employees

EMPLOYEE_KEEP = ["email", "first_name", "last_name", "full_name", "department_id",
                 "job_title", "hire_date", "salary", "is_active", "level"]


def walk_employees(employees: DataFrame, keep=(), names: bool = False, parent_attrs=(),
                   root_attrs=()) -> DataFrame:
    """Reached employees with depth, id path and root id, and only what else is asked for.

    ``names`` adds the path of full names; ``keep``, ``parent_attrs`` and ``root_attrs`` name
    columns (``full_name`` among them) of the employee, the manager and the top leader.
    """
    e = employees.withColumn("full_name", full_name("first_name", "last_name"))
    return walk_down(e, "employee_id", "manager_id", "full_name" if names else None, keep=keep,
                     parent_attrs=parent_attrs, root_attrs=root_attrs)


def _id_path() -> F.Column:
    return F.array_join(F.transform("path_ids", lambda x: x.cast("string")),
                        ID_SEPARATOR).alias("path_string")


def _paths() -> tuple[F.Column, F.Column]:
    return F.array_join("path_labels", NAME_SEPARATOR).alias("hierarchy_path"), _id_path()


def employee_hierarchy(employees: DataFrame, walked: DataFrame | None = None) -> DataFrame:
    """Reached employees with depth, name path, id path and root id."""
    w = walked if walked is not None else walk_employees(employees, ["full_name"], names=True)
    return w.select("employee_id", "manager_id", "full_name", "depth", *_paths(),
                    F.col("root_id").alias("root_employee_id"))


def employee_descendants(employees: DataFrame, node_id: int,
                         walked: DataFrame | None = None) -> DataFrame:
    """The node and everyone below it, with depth and id path from the top of the tree.

    Given a walk of the whole forest (``walked``), this is a filter on id-path
    membership. Otherwise only the node's own branch is touched: a walk up from the
    node proves it hangs from a root (its chain ends at a null manager) and yields its
    ancestor path, then a walk down from the node alone collects its subtree, and the
    two are joined on the node id. An unreached or unknown node gives no rows.
    """
    if walked is not None:
        return walked.filter(F.array_contains("path_ids", F.lit(node_id).cast("long"))).select(
            "employee_id", "manager_id", "depth", _id_path())
    links = employees.select("employee_id", "manager_id")
    up = walk_up(links, "employee_id", "manager_id", [node_id])
    chain = up.groupBy(F.col("start_id").alias("_node")).agg(
        F.max_by("manager_id", "level").isNull().alias("_reached"),
        F.max("level").alias("_node_depth"),
        F.transform(F.sort_array(F.collect_list(F.struct(F.col("level"), F.col("employee_id"))),
                                 asc=False), lambda x: x["employee_id"]).alias("_above"))
    chain = chain.filter("_reached")
    if chain.isEmpty():
        return employees.sparkSession.createDataFrame(
            [], "employee_id bigint, manager_id bigint, depth int, path_string string")
    below = walk_down(links, "employee_id", "manager_id", start_ids=[node_id])
    j = below.join(F.broadcast(chain), below["root_id"] == chain["_node"], "inner")
    ids = F.concat(F.slice("_above", 1, F.col("_node_depth") - 1), F.col("path_ids"))
    return j.select(
        "employee_id", "manager_id",
        (F.col("depth") + F.col("_node_depth") - 1).cast("int").alias("depth"),
        F.array_join(F.transform(ids, lambda x: x.cast("string")), ID_SEPARATOR)
        .alias("path_string"))


def employee_ancestors(employees: DataFrame, node_id: int) -> DataFrame:
    """The management chain from ``node_id`` upward: the node is level 1, ordered by level."""
    e = employees.withColumn("full_name", full_name("first_name", "last_name"))
    up = walk_up(e, "employee_id", "manager_id", [node_id], keep=["full_name"])
    return up.select("employee_id", "full_name", "manager_id", "level").orderBy("level")


def employee_depth_counts(employees: DataFrame, walked: DataFrame | None = None) -> DataFrame:
    """Number of reached employees per depth, ordered by depth."""
    w = walked if walked is not None else walk_employees(employees)
    return (w.groupBy("depth").agg(F.count(F.lit(1)).alias("employee_count"))
            .orderBy("depth"))


def org_salary_rollup(employees: DataFrame, walked: DataFrame | None = None) -> DataFrame:
    """Per reached employee: headcount, active headcount and salary of the whole subtree."""
    w = walked if walked is not None else walk_employees(
        employees, keep=["salary", "is_active"])
    totals = subtree_totals(w.select("employee_id", "path_ids", "salary", "is_active"),
                            "employee_id", {
                                "subtree_headcount": F.count(F.lit(1)),
                                "active_headcount": F.count_if(F.col("is_active")),
                                "subtree_salary": F.sum("salary"),
                            })
    return totals.select("employee_id", "subtree_headcount", "active_headcount",
                         F.col("subtree_salary").cast("decimal(22,2)").alias("subtree_salary"))


def manager_span_of_control(employees: DataFrame) -> DataFrame:
    """Per existing manager: direct reports and active direct reports, links as stored.

    Reports are counted per ``manager_id`` first (map-side combined, so a manager with a
    third of all staff costs one partial row per task), then kept only where the manager
    exists. A self-link does not count.
    """
    links = employees.filter(F.col("manager_id").isNotNull()
                             & (F.col("manager_id") != F.col("employee_id")))
    counts = links.groupBy(F.col("manager_id").alias("employee_id")).agg(
        F.count(F.lit(1)).alias("direct_reports"),
        F.count_if(F.col("is_active")).alias("active_direct_reports"))
    existing = employees.select("employee_id")
    return counts.join(existing, "employee_id", "left_semi")


def check_employee_hierarchy(employees: DataFrame,
                             walked: DataFrame | None = None) -> DataFrame:
    """Employees no top leader reaches, with reason self_reference / missing_parent / unreachable."""
    w = walked if walked is not None else walk_employees(employees)
    return unreached_nodes(employees, w, "employee_id", "manager_id")


def employee_level_consistency(employees: DataFrame,
                               walked: DataFrame | None = None) -> DataFrame:
    """Reached employees whose stored level differs from their depth."""
    w = walked if walked is not None else walk_employees(employees, keep=["level"])
    return w.filter(~F.col("level").eqNullSafe(F.col("depth"))).select(
        "employee_id", F.col("level").alias("stored_level"), "depth")


def level_title(depth: F.Column) -> F.Column:
    """Title of an organisational depth: C-Level, VP/Director, Manager, Senior, Junior."""
    return (F.when(depth == 1, F.lit("C-Level"))
            .when(depth == 2, F.lit("VP/Director"))
            .when(depth == 3, F.lit("Manager"))
            .when(depth == 4, F.lit("Senior"))
            .otherwise(F.lit("Junior")))


def dim_employee_recursive(employees: DataFrame, departments: DataFrame,
                           divisions: DataFrame, as_of: dt.date | str,
                           walked: DataFrame | None = None) -> DataFrame:
    """Reached employees with paths, root leader, manager, department, division and tenure.

    Manager and top-leader attributes are carried down the walk, so no self-join over
    the (possibly skewed) manager key is needed; departments and divisions are joined
    once at the end.
    """
    today = _date(as_of)
    w = walked if walked is not None else walk_employees(
        employees, EMPLOYEE_KEEP, names=True,
        parent_attrs=["full_name", "job_title", "department_id"],
        root_attrs=["full_name", "job_title"])
    dept = departments.select("department_id", "department_name",
                              F.col("division_id").alias("_division_id"))
    div = divisions.select(F.col("division_id").alias("_div"), "division_name")
    j = (w.join(dept, "department_id", "left")
         .join(div, F.col("_division_id") == F.col("_div"), "left"))
    return j.select(
        surrogate_key("employee_id").alias("employee_key"),
        "employee_id", "email", "first_name", "last_name", "full_name", "department_id",
        "department_name", F.col("_division_id").alias("division_id"), "division_name",
        "manager_id",
        F.col("parent_full_name").alias("manager_name"),
        F.col("parent_job_title").alias("manager_title"),
        F.col("parent_department_id").alias("manager_department_id"),
        "job_title", "hire_date", "salary", "is_active",
        F.when(F.col("is_active"), F.lit("Active")).otherwise(F.lit("Inactive"))
         .alias("employee_status"),
        F.col("level").alias("org_level"), "depth", *_paths(),
        level_title(F.col("depth")).alias("level_title"),
        (F.year(today) - F.year("hire_date")).alias("tenure_years"),
        F.col("root_id").alias("root_employee_id"),
        F.col("root_full_name").alias("top_leader_name"),
        F.col("root_job_title").alias("top_leader_title"),
    )


def headcount_by_division(employees: DataFrame, departments: DataFrame,
                          divisions: DataFrame, walked: DataFrame | None = None) -> DataFrame:
    """Headcount, active headcount and salary per division name and level title."""
    w = walked if walked is not None else walk_employees(
        employees, keep=["department_id", "salary", "is_active"])
    dept = departments.select("department_id", F.col("division_id").alias("_division_id"))
    div = divisions.select(F.col("division_id").alias("_div"), "division_name")
    j = (w.select("department_id", "depth", "salary", "is_active")
         .join(dept, "department_id", "left")
         .join(div, F.col("_division_id") == F.col("_div"), "left"))
    return j.groupBy("division_name", level_title(F.col("depth")).alias("level_title")).agg(
        F.count(F.lit(1)).alias("employees"),
        F.count_if(F.col("is_active")).alias("active_employees"),
        F.sum("salary").cast("decimal(22,2)").alias("total_salary"))
