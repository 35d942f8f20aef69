"""The nightly refresh: silver layer, gold marts and quality results.

Every table is written as version ``batch_id`` of its folder under
``out_root``; a rerun with the same batch id finds each version complete and
writes nothing, so it returns the same tables and counts. A failed quality
check is a result row, never an exception.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import gold
from tillroll.plans.quality import quality_report
from tillroll.plans.silver import DEFAULT_AS_OF, Silver
from tillroll.sources.store import new_run_dir, write_version


def nightly_refresh(
    spark: SparkSession, source_dir: str, out_root: str, batch_id: str, run_at: datetime | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the silver tables, the gold marts and the quality results as version
    ``batch_id``, and return the rows per table."""
    s = Silver(spark, source_dir, run_at, as_of)
    written: list[tuple[str, str, str]] = []

    def save(layer: str, name: str, df: DataFrame) -> DataFrame:
        path = write_version(df, f"{out_root}/{layer}/{name}", batch_id)
        written.append((layer, name, path))
        return spark.read.parquet(path)

    customers = save("silver", "silver_customers", s.customers())
    orders = save("silver", "silver_orders", s.orders())
    items = save("silver", "silver_order_items", s.order_items())
    products = save("silver", "silver_products", s.products())
    inventory = save("silver", "silver_inventory", s.inventory())
    save("silver", "silver_stores", s.stores())
    save("silver", "silver_web_logs", s.web_logs())
    save("silver", "silver_weather", s.weather())

    lines = items.select("item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct", "line_total")
    save("gold", "daily_sales", gold.daily_sales(orders, run_at))
    save("gold", "monthly_sales_by_state", gold.monthly_sales_by_state(orders, customers))
    scores = save("gold", "rfm_scores", gold.rfm_scores(orders, as_of))
    save("gold", "rfm_segments", gold.rfm_segments(scores, customers))
    save("gold", "product_revenue", gold.product_revenue(lines, orders))
    save("gold", "product_revenue_monthly", gold.product_revenue_monthly(lines, orders))
    save("gold", "top_customers", gold.top_customers(orders, customers))
    save("gold", "mom_growth", gold.mom_growth(orders))
    save("gold", "category_revenue", gold.category_revenue(lines, products))
    save("gold", "quality_report", quality_report(
        {"customers": customers, "orders": orders, "order_items": lines, "products": products, "inventory": inventory}
    ))

    counts = [
        spark.read.parquet(path).agg(F.count("*").alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for layer, name, path in written
        if name != "quality_report"
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def nightly_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return nightly_refresh(spark, source_dir, new_run_dir(spark, "nightly_refresh"), "nightly")


# -- reference SQL (DuckDB dialect): rows written per table -----------------


def _refresh_counts_sql() -> str:
    from tillroll.plans import gold, silver

    tables = [
        ("silver", "silver_customers", silver.SILVER_CUSTOMERS_SQL),
        ("silver", "silver_orders", silver.SILVER_ORDERS_SQL),
        ("silver", "silver_order_items", silver.SILVER_LINES_SQL),
        ("silver", "silver_products", silver.SILVER_PRODUCTS_SQL),
        ("silver", "silver_inventory", gold.SILVER_INVENTORY_SQL),
        ("silver", "silver_stores", gold.SILVER_STORES_SQL),
        ("silver", "silver_web_logs", gold.SILVER_WEB_LOGS_SQL),
        ("silver", "silver_weather", gold.SILVER_WEATHER_SQL),
        ("gold", "daily_sales", gold.DAILY_SALES_SQL),
        ("gold", "monthly_sales_by_state", gold.MONTHLY_SALES_BY_STATE_SQL),
        ("gold", "rfm_scores", gold.RFM_SCORES_SQL),
        ("gold", "rfm_segments", gold.RFM_SEGMENTS_SQL),
        ("gold", "product_revenue", gold.PRODUCT_REVENUE_SQL),
        ("gold", "product_revenue_monthly", gold.PRODUCT_REVENUE_MONTHLY_SQL),
        ("gold", "top_customers", gold.TOP_CUSTOMERS_SQL),
        ("gold", "mom_growth", gold.MOM_GROWTH_SQL),
        ("gold", "category_revenue", gold.CATEGORY_REVENUE_SQL),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, (SELECT COUNT(*) FROM ({sql})) AS row_count" for layer, name, sql in tables
    )


NIGHTLY_REFRESH_SQL = _refresh_counts_sql()

REFERENCE_SQL = {"nightly_refresh": NIGHTLY_REFRESH_SQL}
