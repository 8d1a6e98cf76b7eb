"""The staff directory: employee-department joins by strategy, and directory checks.

The departments table is small and fixed; employees grow with the data and one department
holds a large share of them, so shuffled joins rely on adaptive execution to split that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.operators.aggregates import rank_desc_within
from cinestat.operators.joins import join_with_strategy, union_tagged
from cinestat.plans.common import tables

JOIN_OUTPUT = ["dep_name", "emp_id", "emp_name"]


def employee_departments(employees: DataFrame, departments: DataFrame, strategy: str = "auto") -> DataFrame:
    """(dep_name, emp_id, emp_name) per (employee row, department row) pair with equal dep_id.

    NULL and unknown keys give nothing; a dep_id listed twice doubles its employees.
    """
    return join_with_strategy(employees, departments, "dep_id", strategy).select(*JOIN_OUTPUT)


def join_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department of every employee, the departments broadcast and employees joined in place."""
    employees, departments = tables(spark, data_dir, "employees", "departments")
    return employee_departments(employees, departments, "broadcast")


def join_repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same join with both sides shuffled by dep_id and hashed per partition."""
    employees, departments = tables(spark, data_dir, "employees", "departments")
    return employee_departments(employees, departments, "shuffle_hash")


def join_sort_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same join with both sides shuffled, sorted on dep_id and merged (spills as needed)."""
    employees, departments = tables(spark, data_dir, "employees", "departments")
    return employee_departments(employees, departments, "merge")


EMPLOYEE_DEPARTMENTS_SQL = """
SELECT d.dep_name, e.emp_id, e.emp_name
FROM employees e JOIN departments d ON d.dep_id = e.dep_id
"""
JOIN_BROADCAST_SQL = EMPLOYEE_DEPARTMENTS_SQL
JOIN_REPARTITION_SQL = EMPLOYEE_DEPARTMENTS_SQL
JOIN_SORT_MERGE_SQL = EMPLOYEE_DEPARTMENTS_SQL


def union_tagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees (tag 1) stacked on departments (tag 2), the input shape of a key-grouped join."""
    employees, departments = tables(spark, data_dir, "employees", "departments")
    tagged = union_tagged(employees, departments)
    return tagged.select("dep_id", "tag", "emp_id", "emp_name", "dep_name")


UNION_TAGGED_ROWS_SQL = """
SELECT dep_id, 1 AS tag, emp_id, emp_name, CAST(NULL AS VARCHAR) AS dep_name FROM employees
UNION ALL
SELECT dep_id, 2 AS tag, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), dep_name FROM departments
"""


def expand_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reduce-side join: group the tagged rows of both tables by dep_id, emit every pair.

    The grouping is Spark's shuffle on dep_id; the pairs of a group are produced by the sort-merge
    join of its two tagged halves, which streams them and spills instead of holding a group's
    rows in memory.
    """
    employees, departments = tables(spark, data_dir, "employees", "departments")
    tagged = union_tagged(employees, departments).where(F.col("dep_id").isNotNull())
    left = tagged.where(F.col("tag") == 1).select("dep_id", "emp_id", "emp_name")
    right = tagged.where(F.col("tag") == 2).select("dep_id", "dep_name")
    return left.join(right.hint("merge"), "dep_id").select(*JOIN_OUTPUT)


EXPAND_PAIRS_SQL = EMPLOYEE_DEPARTMENTS_SQL


def department_employee_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-NULL dep_id in employees: its employees as (emp_id, emp_name), sorted, copies kept.

    A department's list is one value, so the largest department bounds the row size.
    """
    (employees,) = tables(spark, data_dir, "employees")
    members = F.sort_array(F.collect_list(F.struct("emp_id", "emp_name")))
    return employees.where(F.col("dep_id").isNotNull()).groupBy("dep_id").agg(members.alias("members"))


DEPARTMENT_EMPLOYEE_LISTS_SQL = """
SELECT dep_id,
       list(struct_pack(emp_id := emp_id, emp_name := emp_name)
            ORDER BY emp_id, emp_name NULLS FIRST) AS members
FROM employees
WHERE dep_id IS NOT NULL
GROUP BY dep_id
"""


def employee_pages(employees: DataFrame, page_size: int = 1000) -> DataFrame:
    """Members of each non-NULL dep_id in pages: (dep_id, page, members sorted by emp_id, emp_name).

    A row's position is 1 + the rows of its department with a smaller emp_id (copies share it),
    computed by the bucketed rank, so no department is gathered in one task; page
    ``(position - 1) // page_size`` holds at most ``page_size`` positions.
    """
    staffed = employees.where(F.col("dep_id").isNotNull()).withColumn("_order", -F.col("emp_id"))
    ranked = rank_desc_within(staffed, ["dep_id"], "_order", "_position")
    paged = ranked.withColumn("page", F.floor((F.col("_position") - 1) / page_size).cast("int"))
    members = F.sort_array(F.collect_list(F.struct("emp_id", "emp_name")))
    return paged.groupBy("dep_id", "page").agg(members.alias("members"))


def department_employee_pages(spark: SparkSession, data_dir: str, page_size: int = 1000) -> DataFrame:
    """Each department's employees in pages of at most ``page_size`` positions, sorted."""
    (employees,) = tables(spark, data_dir, "employees")
    return employee_pages(employees, page_size)


def department_employee_pages_sql(page_size: int = 1000) -> str:
    """DuckDB statement of ``employee_pages`` for a page size."""
    return f"""
SELECT dep_id, page,
       list(struct_pack(emp_id := emp_id, emp_name := emp_name)
            ORDER BY emp_id, emp_name NULLS FIRST) AS members
FROM (SELECT *, CAST((rank() OVER (PARTITION BY dep_id ORDER BY emp_id) - 1) // {page_size} AS INTEGER) AS page
      FROM employees WHERE dep_id IS NOT NULL)
GROUP BY dep_id, page
"""


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct employees of every departments row, 0 for an empty department."""
    employees, departments = tables(spark, data_dir, "employees", "departments")
    counts = (
        employees.where(F.col("dep_id").isNotNull())
        .select("dep_id", "emp_id")
        .distinct()
        .groupBy("dep_id")
        .agg(F.count(F.lit(1)).alias("employee_count"))
    )
    joined = departments.join(counts, "dep_id", "left")
    return joined.select("dep_id", "dep_name", F.coalesce("employee_count", F.lit(0)).alias("employee_count"))


DEPARTMENT_HEADCOUNT_SQL = """
SELECT d.dep_id, d.dep_name,
       (SELECT count(DISTINCT e.emp_id) FROM employees e WHERE e.dep_id = d.dep_id) AS employee_count
FROM departments d
"""


def employees_unknown_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct employees rows whose dep_id is NULL or names no department."""
    employees, departments = tables(spark, data_dir, "employees", "departments")
    listed = departments.select("dep_id").distinct()
    return employees.join(listed, "dep_id", "left_anti").select("emp_id", "emp_name", "dep_id").distinct()


EMPLOYEES_UNKNOWN_DEPARTMENT_SQL = """
SELECT DISTINCT emp_id, emp_name, dep_id FROM employees e
WHERE dep_id IS NULL OR NOT EXISTS (SELECT 1 FROM departments d WHERE d.dep_id = e.dep_id)
"""
