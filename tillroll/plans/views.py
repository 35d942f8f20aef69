"""The silver layer by name: tables and reporting views for any SQL text.

Views are stored as SQL, so they always show the present rows of their tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.silver import Silver
from tillroll.sources.catalog import replace_table


def _amount(aggregate: str, col: str) -> str:
    """An aggregate over exact decimals, rounded half-up to cents."""
    return f"CAST(ROUND({aggregate}(CAST({col} AS DECIMAL(28, 10))), 2) AS DOUBLE)"


VIEWS = {
    "v_order_summary": """
SELECT o.order_id, o.customer_id, o.order_date, o.status, o.total_amount, c.full_name AS customer_name, c.city, c.state,
       COALESCE(i.item_count, 0) AS item_count
FROM {layer}.orders o
LEFT JOIN {layer}.customers c ON c.customer_id = o.customer_id
LEFT JOIN (SELECT order_id, COUNT(*) AS item_count FROM {layer}.order_items GROUP BY order_id) i ON i.order_id = o.order_id
""",
    "v_product_stock": """
SELECT p.product_id, p.product_name, p.category, p.unit_price, i.warehouse_id, i.stock_qty, i.reorder_level, i.is_low_stock
FROM {layer}.products p LEFT JOIN {layer}.inventory i ON i.product_id = p.product_id
""",
    # The rate is rounded half-up in whole tenths of a percent.
    "v_top_endpoints": f"""
SELECT endpoint, COUNT(*) AS hits, COUNT_IF(status_code = 200) AS ok_hits, COUNT_IF(status_code = 404) AS not_found_hits,
       COUNT_IF(status_code = 500) AS server_error_hits, COUNT_IF(status_code NOT IN (200, 301, 302)) AS error_hits,
       COUNT_IF(status_code >= 400) AS error_count,
       ((2000 * COUNT_IF(status_code >= 400) + COUNT(*)) DIV (2 * COUNT(*))) / 10D AS error_rate_pct,
       {_amount("AVG", "response_size")} AS avg_bytes
FROM {{layer}}.web_logs GROUP BY endpoint
""",
    "v_daily_orders": f"""
SELECT order_date, COUNT(*) AS order_count, {_amount("SUM", "total_amount")} AS revenue,
       {_amount("AVG", "total_amount")} AS avg_order_value, COUNT_IF(is_cancelled) AS cancelled_count
FROM {{layer}}.orders GROUP BY order_date
""",
    "v_cancelled_orders_by_customer": f"""
SELECT o.customer_id, c.full_name, o.cancelled_orders, o.cancelled_amount
FROM (SELECT customer_id, COUNT(*) AS cancelled_orders, {_amount("SUM", "total_amount")} AS cancelled_amount
      FROM {{layer}}.orders WHERE is_cancelled GROUP BY customer_id) o
LEFT JOIN {{layer}}.customers c ON c.customer_id = o.customer_id
""",
}

ALL_CANCELLED = "SELECT * FROM silver.v_cancelled_orders_by_customer"


def publish_views(spark: SparkSession, layer: str = "silver") -> None:
    """Define the reporting views over the named tables of a layer."""
    for name, text in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {text.format(layer=layer)}")


def publish_layer(silver: Silver, layer: str = "silver") -> None:
    """Store the silver tables under their names and define the views over them."""
    tables = {
        "customers": silver.customers, "orders": silver.orders, "order_items": silver.order_items,
        "products": silver.products, "inventory": silver.inventory, "web_logs": silver.web_logs,
    }
    for name, build in tables.items():
        replace_table(build(), f"{layer}.{name}")
    publish_views(silver.src.spark, layer)


def query_layers_by_sql_job(spark: SparkSession, source_dir: str, sql: str = ALL_CANCELLED) -> DataFrame:
    """Publish the silver layer of a data set and return the result of any
    SELECT over its tables and views."""
    publish_layer(Silver(spark, source_dir))
    return spark.sql(sql)


# -- reference SQL (DuckDB dialect) over the landed tables ------------------

from tillroll.plans.gold import _with_silver

CANCELLED_ORDERS_BY_CUSTOMER_SQL = _with_silver("""
SELECT o.customer_id, ANY_VALUE(c.full_name) AS full_name, COUNT(*) AS cancelled_orders,
       CAST(ROUND(SUM(CAST(o.total_amount AS DECIMAL(28, 10))), 2) AS DOUBLE) AS cancelled_amount
FROM silver_orders o LEFT JOIN silver_customers c ON c.customer_id = o.customer_id
WHERE o.is_cancelled GROUP BY o.customer_id
""")

REFERENCE_SQL = {"query_layers_by_sql": CANCELLED_ORDERS_BY_CUSTOMER_SQL}
