"""Subtotal reports: rollup, cube and grouping sets with labelled levels.

``grouping()`` tells a rolled-up NULL from a real NULL, so real NULL states
or categories stay visible as their own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import exact, money
from tillroll.plans.silver import Silver


def _active_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    active = orders.where((F.col("is_cancelled") == F.lit(False))).select("order_id", "order_date", "customer_id")
    return lines.join(active, "order_id")


def sales_rollup(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue and units by (year, month), by year, and in total. The total
    row is a separate global aggregate, so it exists even with no lines."""
    l = _active_lines(lines, orders).where(F.col("order_date").isNotNull()).select(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"), "line_total", "quantity"
    )
    levels = l.groupingSets([["year", "month"], ["year"]], "year", "month").agg(
        F.sum(exact("line_total")).alias("_rev"), F.sum("quantity").alias("units"), F.grouping("month").alias("_gm")
    )
    by_level = levels.select(
        "year", "month", F.when(F.col("_gm") == 1, "year").otherwise("month").alias("level"),
        money("_rev").alias("revenue"), "units",
    )
    total = l.agg(F.sum(exact("line_total")).alias("_rev"), F.sum("quantity").alias("units")).select(
        F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"), F.lit("total").alias("level"),
        F.coalesce(money("_rev"), F.lit(0.0)).alias("revenue"), F.coalesce("units", F.lit(0)).cast("long").alias("units"),
    )
    return by_level.unionByName(total)


def sales_cube(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Active line revenue for every combination of customer state and product
    category, rolled-up levels shown as ``ALL``."""
    l = (
        _active_lines(lines, orders)
        .join(customers.select("customer_id", "state"), "customer_id", "left")
        .join(products.select("product_id", "category"), "product_id", "left")
    )
    cube = l.cube("state", "category").agg(
        F.sum(exact("line_total")).alias("_rev"), F.count("*").alias("lines"),
        F.grouping("state").alias("_gs"), F.grouping("category").alias("_gc"),
    )
    s_rolled, c_rolled = F.col("_gs") == 1, F.col("_gc") == 1
    level = (
        F.when(~s_rolled & ~c_rolled, "state+category").when(~s_rolled, "state").when(~c_rolled, "category").otherwise("total")
    )
    return cube.select(
        F.when(s_rolled, F.lit("ALL")).otherwise(F.col("state")).alias("state"),
        F.when(c_rolled, F.lit("ALL")).otherwise(F.col("category")).alias("category"),
        s_rolled.alias("state_rolled"), c_rolled.alias("category_rolled"), level.alias("level"),
        money("_rev").alias("revenue"), "lines",
    )


def sales_grouping_sets(orders: DataFrame) -> DataFrame:
    """Active revenue by payment method and status, by method, and by status."""
    o = orders.where(F.col("is_cancelled") == F.lit(False))
    g = o.groupingSets(
        [["payment_method_clean", "status"], ["payment_method_clean"], ["status"]], "payment_method_clean", "status"
    ).agg(
        F.sum(exact("total_amount")).alias("_rev"), F.count("*").alias("orders"),
        F.grouping("payment_method_clean").alias("_gp"), F.grouping("status").alias("_gs"),
    )
    level = F.when((F.col("_gp") == 0) & (F.col("_gs") == 0), "method+status").when(F.col("_gp") == 0, "method").otherwise("status")
    return g.select("payment_method_clean", "status", level.alias("level"), money("_rev").alias("revenue"), "orders")


def sales_rollup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return sales_rollup(s.lines(), s.orders())


def sales_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return sales_cube(s.lines(), s.orders(), s.customers(), s.products())


def sales_grouping_sets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_grouping_sets(Silver(spark, source_dir).orders())



# -- reference SQL (DuckDB dialect) over the landed tables ------------------

from tillroll.plans.gold import _with_silver

SALES_GROUPING_SETS_SQL = _with_silver("""
SELECT payment_method_clean, status,
       CASE WHEN grouping(payment_method_clean) = 0 AND grouping(status) = 0 THEN 'method+status'
            WHEN grouping(payment_method_clean) = 0 THEN 'method' ELSE 'status' END AS level,
       CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(28,10))), 2) AS DOUBLE) AS revenue, COUNT(*) AS orders
FROM silver_orders WHERE NOT is_cancelled
GROUP BY GROUPING SETS ((payment_method_clean, status), (payment_method_clean), (status))
""")

SALES_ROLLUP_SQL = _with_silver("""
WITH l AS (
  SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month, i.line_total, i.quantity
  FROM silver_lines i JOIN silver_orders o USING (order_id) WHERE NOT o.is_cancelled AND o.order_date IS NOT NULL
)
SELECT year, month, CASE WHEN grouping(month) = 1 THEN 'year' ELSE 'month' END AS level,
       CAST(ROUND(SUM(CAST(line_total AS DECIMAL(28,10))), 2) AS DOUBLE) AS revenue, CAST(SUM(quantity) AS BIGINT) AS units
FROM l GROUP BY GROUPING SETS ((year, month), (year))
UNION ALL
SELECT NULL, NULL, 'total', coalesce(CAST(ROUND(SUM(CAST(line_total AS DECIMAL(28,10))), 2) AS DOUBLE), 0.0),
       CAST(coalesce(SUM(quantity), 0) AS BIGINT) FROM l
""")

SALES_CUBE_SQL = _with_silver("""
WITH l AS (
  SELECT c.state, p.category, i.line_total
  FROM silver_lines i JOIN silver_orders o USING (order_id)
  LEFT JOIN silver_customers c ON c.customer_id = o.customer_id
  LEFT JOIN silver_products p ON p.product_id = i.product_id
  WHERE NOT o.is_cancelled
)
SELECT CASE WHEN grouping(state) = 1 THEN 'ALL' ELSE state END AS state,
       CASE WHEN grouping(category) = 1 THEN 'ALL' ELSE category END AS category,
       grouping(state) = 1 AS state_rolled, grouping(category) = 1 AS category_rolled,
       CASE WHEN grouping(state) = 0 AND grouping(category) = 0 THEN 'state+category' WHEN grouping(state) = 0 THEN 'state'
            WHEN grouping(category) = 0 THEN 'category' ELSE 'total' END AS level,
       CAST(ROUND(SUM(CAST(line_total AS DECIMAL(28,10))), 2) AS DOUBLE) AS revenue, COUNT(*) AS lines
FROM l GROUP BY CUBE (state, category)
""")

REFERENCE_SQL = {
    "sales_grouping_sets": SALES_GROUPING_SETS_SQL,
    "sales_rollup": SALES_ROLLUP_SQL,
    "sales_cube": SALES_CUBE_SQL,
}
