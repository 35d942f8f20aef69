"""The assortment: prices charged, products bought together, stock to reorder."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import exact, money
from tillroll.functions.dates import utc_date, week_start
from tillroll.operators.dedup import latest_per_key
from tillroll.operators.ordered import pin
from tillroll.plans.gold import SILVER_INVENTORY_SQL, _with_silver
from tillroll.plans.silver import DEFAULT_AS_OF, Silver
from tillroll.sources.tables import Sources

#: Products of a basket that one task pairs with the rest of it.
BASKET_PART = 200


def price_periods(bronze_products: DataFrame) -> DataFrame:
    """Catalogue prices with the days they were in force: from the day a price
    landed until the day before the next one did."""
    priced = bronze_products.select("product_id", "unit_price", "_ingested_at", "_batch_id", "_source_file")
    daily = latest_per_key(priced.withColumn("from_day", utc_date("_ingested_at")), ["product_id", "from_day"],
                           ["_ingested_at", "_batch_id", "_source_file"])
    until = F.lead("from_day").over(Window.partitionBy("product_id").orderBy("from_day"))
    return daily.select("product_id", "from_day", until.alias("until_day"), F.col("unit_price").alias("catalogue_price"))


def off_catalogue_prices(lines: DataFrame, orders: DataFrame, bronze_products: DataFrame) -> DataFrame:
    """Order lines charged at another price than the catalogue's on the order's day.

    Periods turn the search for the last price before a date into a join on the
    product with a range of days, which needs no window over a product's sales.
    """
    dated = lines.select("item_id", "order_id", "product_id", "unit_price").join(
        orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date"), "order_id"
    )
    p = price_periods(bronze_products).withColumnRenamed("product_id", "_product")
    day = F.col("order_date")
    in_force = (F.col("product_id") == F.col("_product")) & (day >= F.col("from_day")) & (
        F.col("until_day").isNull() | (day < F.col("until_day"))
    )
    return dated.join(p, in_force).where(F.col("unit_price") != F.col("catalogue_price")).select(
        "item_id", "order_id", "product_id", "order_date", "unit_price", "catalogue_price",
        money(exact("unit_price") - exact("catalogue_price")).alias("price_difference"),
    )


def products_bought_together(lines: DataFrame, orders: DataFrame, part: int = BASKET_PART) -> DataFrame:
    """Pairs of products that share an active order: how many orders hold both
    and each, and how much more often than chance they meet (``lift``).

    A basket's products are dealt into parts of about ``part``; each part is
    paired with the whole basket in a task of its own, so that a basket of
    thousands is no single task's work. Pairs are counted before they move.
    """
    active = orders.where(~F.col("is_cancelled")).select("order_id")
    # Pinned, as the pairs and the counts all start from the baskets.
    baskets = pin(lines.select("order_id", "product_id").join(active, "order_id", "left_semi").distinct())
    sized = baskets.withColumn("_parts", F.ceil(F.count("*").over(Window.partitionBy("order_id")) / part).cast("int"))
    a = sized.select("order_id", F.pmod(F.hash("product_id"), "_parts").alias("_part"), F.col("product_id").alias("product_a"))
    b = sized.select("order_id", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"), F.col("product_id").alias("product_b"))
    pairs = a.join(b, ["order_id", "_part"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders_together")
    )
    alone = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    total = baskets.agg(F.count_distinct("order_id").alias("_total"))
    lift = F.col("orders_together").cast("double") * F.col("_total") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        pairs.join(alone.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(alone.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .crossJoin(F.broadcast(total))  # one row
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )


def inventory_reorder_plan(
    inventory: DataFrame, orders: DataFrame, lines: DataFrame, as_of: date = DEFAULT_AS_OF, days: int = 90
) -> DataFrame:
    """Per low-stock product and warehouse, the quantity that brings stock back to
    twice the reorder level, with the product's units sold in the last ``days``."""
    recent = orders.where(~F.col("is_cancelled") & F.col("order_date").between(F.date_sub(F.lit(as_of), days), F.lit(as_of)))
    sold = lines.join(recent.select("order_id"), "order_id", "left_semi").groupBy("product_id").agg(F.sum("quantity").alias("_sold"))
    need = 2 * F.col("reorder_level").cast("long") - F.col("stock_qty")
    return inventory.where("is_low_stock").join(sold, "product_id", "left").select(
        "product_id", "warehouse_id", "stock_qty", "reorder_level", F.greatest(need, F.lit(0)).alias("order_qty"),
        F.coalesce("_sold", F.lit(0)).alias("recent_units_sold"),
    )


def demand_forecast(
    lines: DataFrame, orders: DataFrame, as_of: date = DEFAULT_AS_OF, horizon: int = 4, alpha: float = 0.2
) -> DataFrame:
    """Units that each product will sell in the next ``horizon`` weeks, by
    exponential smoothing of its weekly sales, and the mean error so far.

    Units are added up by product and week first, so what is folded per product
    is one entry for each week with sales. Weeks without any shrink the level by
    a known factor and need no entry. ``alpha`` lies above 0 and up to 1.
    """
    last = as_of - timedelta(days=as_of.weekday() + 7)  # the last full week's Monday
    dated = orders.where(~F.col("is_cancelled") & (F.col("order_date") < F.lit(last + timedelta(days=7)))).select("order_id", "order_date")
    weekly = (
        lines.select("order_id", "product_id", "quantity").join(dated, "order_id")
        .groupBy("product_id", week_start("order_date").alias("week")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("units"))
    )
    history = weekly.groupBy("product_id").agg(
        F.min("week").alias("first_week"), F.sort_array(F.collect_list(F.struct("week", "units"))).alias("sales")
    )

    def state(week, level, error):
        return F.struct(week.alias("week"), level.alias("level"), error.alias("error"))

    def idle(s, weeks):
        """The state after some weeks without sales."""
        left = F.pow(F.lit(1 - alpha), weeks)
        return s["level"] * left, s["error"] + F.abs(s["level"]) * (1 - left) / alpha

    def sell(s, sale):
        level, error = idle(s, F.date_diff(sale["week"], s["week"]) / 7 - 1)
        return state(sale["week"], alpha * sale["units"] + (1 - alpha) * level, error + F.abs(sale["units"] - level))

    first = F.col("sales")[0]
    final = F.aggregate(F.slice("sales", 2, F.size("sales")), state(first["week"], first["units"], F.lit(0.0)), sell)
    level, error = idle(F.col("final"), F.date_diff(F.lit(last), F.col("final")["week"]) / 7)
    weeks = (F.date_diff(F.lit(last), "first_week") / 7).cast("int") + 1
    return history.withColumn("final", final).select(
        "product_id", "first_week", weeks.alias("history_weeks"), (horizon * level).alias("forecast_units"),
        F.when(weeks > 1, error / (weeks - 1)).alias("mean_error"),
    )


def demand_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return demand_forecast(s.lines(), s.order_amounts(), s.as_of)


def off_catalogue_prices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return off_catalogue_prices(s.lines(), s.order_amounts(), Sources(spark, source_dir).products)


def products_bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return products_bought_together(s.lines(), s.order_amounts())


def inventory_reorder_plan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return inventory_reorder_plan(s.inventory(), s.order_amounts(), s.lines(), s.as_of)


# -- reference SQL (DuckDB dialect) over the landed tables ------------------

OFF_CATALOGUE_PRICES_SQL = _with_silver("""
WITH prices AS (
  SELECT product_id, unit_price AS catalogue_price, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS day, _ingested_at, _batch_id, _source_file
  FROM bronze_products
), l AS (
  SELECT l.item_id, l.order_id, l.product_id, o.order_date, l.unit_price, p.catalogue_price
  FROM silver_lines l JOIN silver_orders o USING (order_id) JOIN prices p ON p.product_id = l.product_id AND p.day <= o.order_date
  QUALIFY row_number() OVER (PARTITION BY l.item_id ORDER BY p._ingested_at DESC, p._batch_id DESC, p._source_file DESC,
                             p.catalogue_price DESC NULLS LAST) = 1
)
SELECT *, CAST(ROUND(CAST(unit_price AS DECIMAL(28,10)) - CAST(catalogue_price AS DECIMAL(28,10)), 2) AS DOUBLE) AS price_difference
FROM l WHERE unit_price <> catalogue_price
""")

PRODUCTS_BOUGHT_TOGETHER_SQL = _with_silver("""
WITH b AS (SELECT DISTINCT l.order_id, l.product_id FROM silver_lines l JOIN silver_orders o USING (order_id) WHERE NOT o.is_cancelled),
n AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, a.n AS orders_a, c.n AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM b) / (CAST(a.n AS DOUBLE) * c.n) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n c ON c.product_id = product_b
""")

INVENTORY_REORDER_PLAN_SQL = _with_silver(f"""
SELECT i.product_id, i.warehouse_id, i.stock_qty, i.reorder_level,
       greatest(2 * CAST(i.reorder_level AS BIGINT) - i.stock_qty, 0) AS order_qty, CAST(coalesce(s.sold, 0) AS BIGINT) AS recent_units_sold
FROM ({SILVER_INVENTORY_SQL}) i LEFT JOIN (
  SELECT l.product_id, SUM(l.quantity) AS sold FROM silver_lines l JOIN silver_orders o USING (order_id)
  WHERE NOT o.is_cancelled AND o.order_date BETWEEN DATE '2024-10-03' AND DATE '2025-01-01' GROUP BY l.product_id) s USING (product_id)
WHERE i.is_low_stock
""")

REFERENCE_SQL = {
    "off_catalogue_prices": OFF_CATALOGUE_PRICES_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "inventory_reorder_plan": INVENTORY_REORDER_PLAN_SQL,
}
