"""Employee reports: managers, reporting chains, salary and payroll."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions import strip_ws, whole_months_between
from tillroll.operators.ordered import pin
from tillroll.plans.silver import DEFAULT_AS_OF
from tillroll.sources.tables import Sources


def staff_with_manager(staff: DataFrame) -> DataFrame:
    """Every employee with the manager's name (NULL for the root or a manager not
    on file) and the number of direct reports."""
    mgr = staff.select(F.col("emp_id").alias("manager_id"), F.col("name").alias("manager_name"))
    reports = staff.where(F.col("manager_id").isNotNull()).groupBy(F.col("manager_id").alias("emp_id")).agg(
        F.count("*").alias("direct_reports")
    )
    return (
        staff.select("emp_id", "name", "manager_id")
        .join(mgr, "manager_id", "left")
        .join(reports, "emp_id", "left")
        .select("emp_id", "name", "manager_id", "manager_name", F.coalesce("direct_reports", F.lit(0)).alias("direct_reports"))
    )


def staff_reporting_levels(staff: DataFrame) -> DataFrame:
    """Walk manager links upward from every employee at once.

    Each round is one join of the open walks with the staff table; a walk
    stops at a NULL manager (``complete``, or ``root`` at level 0), at a
    manager not on file (``broken``), or on reaching an employee it already
    visited (``cycle``). Rounds are bounded by the longest chain.
    """
    links = staff.select(F.col("emp_id").alias("_node"), F.col("manager_id").alias("_next"))
    walks = staff.select(
        "emp_id", F.col("emp_id").alias("_at"), F.col("manager_id").alias("_next"), F.array("emp_id").alias("_seen"),
        F.lit(0).alias("level"), F.lit(None).cast("string").alias("chain_status"),
    )
    while True:
        walks = pin(walks.withColumn(
            "chain_status",
            F.when(F.col("chain_status").isNotNull(), F.col("chain_status"))
            .when(F.col("_next").isNull(), F.when(F.col("level") == 0, "root").otherwise("complete"))
            .when(F.array_contains("_seen", F.col("_next")), "cycle"),
        ))
        if walks.where(F.col("chain_status").isNull()).isEmpty():
            break
        step = walks.join(links.withColumnRenamed("_next", "_after"), walks["_next"] == links["_node"], "left")
        open_walk = F.col("chain_status").isNull()
        walks = step.select(
            "emp_id",
            F.when(open_walk & F.col("_node").isNotNull(), F.col("_node")).otherwise(F.col("_at")).alias("_at"),
            F.when(open_walk & F.col("_node").isNotNull(), F.col("_after")).otherwise(F.col("_next")).alias("_next"),
            F.when(open_walk & F.col("_node").isNotNull(), F.array_append("_seen", F.col("_node"))).otherwise(F.col("_seen")).alias("_seen"),
            F.when(open_walk & F.col("_node").isNotNull(), F.col("level") + 1).otherwise(F.col("level")).alias("level"),
            F.when(open_walk & F.col("_node").isNull(), F.lit("broken")).otherwise(F.col("chain_status")).alias("chain_status"),
        )
    return walks.select("emp_id", F.col("level").cast("int").alias("level"), F.col("_at").alias("top_id"), "chain_status")


def above_average_salary(staff: DataFrame) -> DataFrame:
    """Employees paid strictly more than the company-wide mean salary."""
    avg = staff.agg(F.avg(F.col("salary").cast(DecimalType(20, 2))).alias("_avg"))
    return staff.crossJoin(F.broadcast(avg)).where(F.col("salary") > F.col("_avg")).select(
        "emp_id", "name", strip_ws("department").alias("department"), "salary",
        F.round("_avg", 2).cast(DecimalType(12, 2)).alias("avg_salary"),
    )


def payroll(staff: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Monthly salary times whole months worked up to ``as_of`` per employee,
    plus a total row with the rows skipped for a missing salary."""
    months = F.greatest(whole_months_between(F.col("hire_date"), F.lit(as_of)), F.lit(0))
    paid = staff.where(F.col("salary").isNotNull()).select(
        F.lit("employee").alias("kind"), "emp_id", months.alias("months_worked"),
        (F.col("salary") * months).cast(DecimalType(22, 2)).alias("pay"), F.lit(None).cast("long").alias("skipped"),
    )
    total = staff.agg(
        F.sum(F.when(F.col("salary").isNotNull(), (F.col("salary") * months).cast(DecimalType(22, 2)))).alias("pay"),
        F.count_if(F.col("salary").isNull()).alias("skipped"),
    ).select(
        F.lit("total").alias("kind"), F.lit(None).cast("long").alias("emp_id"), F.lit(None).cast("int").alias("months_worked"),
        F.coalesce(F.col("pay"), F.lit(0)).cast(DecimalType(22, 2)).alias("pay"), "skipped",
    )
    return paid.unionByName(total)


def staff_with_manager_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return staff_with_manager(Sources(spark, source_dir).staff)


def staff_reporting_levels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return staff_reporting_levels(Sources(spark, source_dir).staff)


def above_average_salary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return above_average_salary(Sources(spark, source_dir).staff)


def payroll_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payroll(Sources(spark, source_dir).staff)



# -- reference SQL (DuckDB dialect) over the landed ``staff`` table ---------

STAFF_WITH_MANAGER_SQL = """
SELECT s.emp_id, s.name, s.manager_id, m.name AS manager_name, coalesce(r.n, 0) AS direct_reports
FROM staff s LEFT JOIN staff m ON m.emp_id = s.manager_id
LEFT JOIN (SELECT manager_id, COUNT(*) AS n FROM staff WHERE manager_id IS NOT NULL GROUP BY manager_id) r ON r.manager_id = s.emp_id
"""

ABOVE_AVERAGE_SALARY_SQL = r"""
SELECT emp_id, name, regexp_replace(department, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS department, salary,
       CAST(ROUND(SUM(salary) OVER () / COUNT(salary) OVER (), 2) AS DECIMAL(12,2)) AS avg_salary
FROM staff
QUALIFY salary * COUNT(salary) OVER () > SUM(salary) OVER ()
"""

REFERENCE_SQL = {
    "staff_with_manager": STAFF_WITH_MANAGER_SQL,
    "above_average_salary": ABOVE_AVERAGE_SALARY_SQL,
}

PAYROLL_SQL = """
WITH m AS (
  SELECT emp_id, salary,
         CASE WHEN DATE '2025-01-01' >= hire_date THEN
                (year(DATE '2025-01-01') - year(hire_date)) * 12 + month(DATE '2025-01-01') - month(hire_date)
                - CASE WHEN day(DATE '2025-01-01') < day(hire_date) THEN 1 ELSE 0 END
              ELSE 0 END AS months
  FROM staff
)
SELECT 'employee' AS kind, emp_id, CAST(months AS INTEGER) AS months_worked, CAST(salary * months AS DECIMAL(22,2)) AS pay,
       CAST(NULL AS BIGINT) AS skipped
FROM m WHERE salary IS NOT NULL
UNION ALL
SELECT 'total', NULL, NULL, CAST(coalesce(SUM(salary * months), 0) AS DECIMAL(22,2)), COUNT(*) FILTER (WHERE salary IS NULL) FROM m
"""

REFERENCE_SQL["payroll"] = PAYROLL_SQL

STAFF_REPORTING_LEVELS_SQL = """
WITH RECURSIVE walk(emp_id, cur, nxt, seen, level) AS (
  SELECT emp_id, emp_id, manager_id, [emp_id], 0 FROM staff
  UNION ALL
  SELECT w.emp_id, s.emp_id, s.manager_id, list_append(w.seen, s.emp_id), w.level + 1
  FROM walk w JOIN staff s ON s.emp_id = w.nxt
  WHERE w.nxt IS NOT NULL AND NOT list_contains(w.seen, w.nxt)
)
SELECT emp_id, CAST(level AS INTEGER) AS level, cur AS top_id,
       CASE WHEN nxt IS NULL THEN CASE WHEN level = 0 THEN 'root' ELSE 'complete' END
            WHEN list_contains(seen, nxt) THEN 'cycle' ELSE 'broken' END AS chain_status
FROM walk QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY level DESC) = 1
"""

REFERENCE_SQL["staff_reporting_levels"] = STAFF_REPORTING_LEVELS_SQL
