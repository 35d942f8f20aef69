"""How orders turn out after they are placed: deliveries, corrections, weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import exact, half_up_ratio, iso_date, lower_trim, money
from tillroll.functions.dates import month_start, utc_date, year_month
from tillroll.operators.dedup import LANDING_ORDER, latest_per_key
from tillroll.operators.ordered import null_safe_join
from tillroll.plans.gold import _with_silver
from tillroll.plans.landing import land_weather_envelope
from tillroll.plans.silver import Silver, is_cancelled


def delivery_times(bronze: DataFrame, orders: DataFrame, slow_days: int = 7) -> DataFrame:
    """Per month of order: how long deliveries took, and what is still open.

    An order is delivered on the day that its first ``delivered`` row landed,
    whatever was landed for it later. The median and the 90th percentile are
    days that occur. Their aggregate counts equal days, so its size depends on
    the days, not on the orders.
    """
    arrived = (
        bronze.where(lower_trim("status") == "delivered")
        .groupBy("order_id").agg(utc_date(F.min("_ingested_at")).alias("_day"), F.lit(True).alias("_delivered"))
    )
    dated = orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date", "status")
    rows = null_safe_join(dated, arrived, ["order_id"], "left").withColumn("_days", F.date_diff("_day", "order_date"))
    return rows.groupBy(year_month("order_date").alias("order_month")).agg(
        F.count("_delivered").alias("delivered_orders"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _days)").cast("int").alias("median_days"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY _days)").cast("int").alias("p90_days"),
        F.count_if(F.col("_days") > slow_days).alias("slow_orders"),
        F.count_if(F.col("_delivered").isNull() & F.col("status").isin("pending", "shipped")).alias("open_orders"),
    )


def revenue_restatements(bronze: DataFrame, close_days: int = 5) -> DataFrame:
    """Per month: revenue when its books closed, revenue now, and why they differ.

    Books close at midnight UTC, so of all rows that an order got on one day
    only the last can matter. Each of these stood until the order's next one:
    it was reported if the close of its month lies in between, and is current
    if nothing followed.
    """
    rows = bronze.select("order_id", "customer_id", "order_date", "status", "total_amount", *LANDING_ORDER)
    daily = latest_per_key(rows.withColumn("_day", utc_date("_ingested_at")), ["order_id", "_day"], LANDING_ORDER)
    order = Window.partitionBy("order_id")
    turn = order.orderBy(F.col("_day").asc_nulls_first())
    cancelled = is_cancelled(lower_trim("status"))
    day = iso_date("order_date")
    versions = daily.select(
        year_month(day).alias("order_month"),
        F.date_add(F.add_months(month_start(day), 1), close_days).alias("_close"),
        F.when(cancelled, 0).otherwise(F.coalesce(exact("total_amount"), F.lit(0))).alias("_amount"),
        "_day",
        F.lead("_day").over(turn).alias("_next"),
        F.min("_day").over(order).alias("_first"),
        F.last(cancelled).over(turn.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_gone"),
    ).where(F.col("order_month").isNotNull())
    current = F.col("_next").isNull()
    reported = F.coalesce(F.col("_day") < F.col("_close"), F.lit(False)) & F.coalesce(F.col("_next") >= F.col("_close"), F.lit(True))
    late = current & F.coalesce(F.col("_first") >= F.col("_close"), F.lit(True))

    def total(which):
        return F.sum(F.when(which, F.col("_amount")).otherwise(0))

    sums = versions.where(reported | current).groupBy("order_month").agg(
        total(reported).alias("_reported"), total(current).alias("_current"), total(late).alias("_late"),
        total(reported & F.col("_gone")).alias("_cancelled"),
    )
    return sums.select(
        "order_month",
        money("_reported").alias("reported_revenue"),
        money("_current").alias("current_revenue"),
        money("_late").alias("late_change"),
        money(-F.col("_cancelled")).alias("cancelled_change"),
        money(F.col("_current") - F.col("_reported") - F.col("_late") + F.col("_cancelled")).alias("other_change"),
    )


def sales_by_weather(weather: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and revenue under each weather condition.

    A city's day has one condition, the one fetched last. Orders are added up
    by city and day before they meet the weather, so large cities stay small.
    """
    days = weather.select(
        lower_trim("city").alias("city"), iso_date("date").alias("day"), lower_trim("condition").alias("condition"),
        "_api_fetched_at", "response_id",
    ).where((F.col("city") != "") & F.col("day").isNotNull() & (F.col("condition") != ""))
    last = Window.partitionBy("city", "day").orderBy(
        F.col("_api_fetched_at").desc_nulls_last(), F.col("response_id").desc_nulls_last(), "condition"
    )
    days = days.withColumn("_rank", F.row_number().over(last)).where("_rank = 1").select("city", "day", "condition")
    sales = (
        orders.where(~F.col("is_cancelled"))
        .groupBy(lower_trim("shipping_city").alias("city"), F.col("order_date").alias("day"))
        .agg(F.count("*").alias("_orders"), F.sum(exact("total_amount")).alias("_revenue"))
    )
    totals = days.join(sales, ["city", "day"], "left").groupBy("condition").agg(
        F.count("*").alias("city_days"),
        F.coalesce(F.sum("_orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).alias("_revenue"),
    )
    return totals.select(
        "condition", "city_days", "orders", money("_revenue").alias("revenue"),
        half_up_ratio("orders", "city_days").alias("orders_per_day"),
        half_up_ratio("_revenue", "city_days").alias("revenue_per_day"),
    )


def delivery_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return delivery_times(s.src.orders, s.order_amounts())


def revenue_restatements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_restatements(Silver(spark, source_dir).src.orders)


def sales_by_weather_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return sales_by_weather(land_weather_envelope(s.src.weather_responses), s.orders())


# -- reference SQL (DuckDB dialect) over the landed tables ------------------

DELIVERY_TIMES_SQL = _with_silver(r"""
WITH arrived AS (
  SELECT order_id, CAST(MIN(_ingested_at) AT TIME ZONE 'UTC' AS DATE) AS day FROM bronze_orders
  WHERE lower(regexp_replace(status, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) = 'delivered' GROUP BY order_id
), o AS (
  SELECT strftime(s.order_date, '%Y-%m') AS order_month, s.status, a.day IS NOT NULL AS delivered, a.day - s.order_date AS days
  FROM silver_orders s LEFT JOIN arrived a ON s.order_id IS NOT DISTINCT FROM a.order_id WHERE s.order_date IS NOT NULL
), ranked AS (
  SELECT *, COUNT(days) OVER (PARTITION BY order_month ORDER BY days) AS within, COUNT(days) OVER (PARTITION BY order_month) AS n FROM o
)
SELECT order_month, COUNT(*) FILTER (WHERE delivered) AS delivered_orders,
       CAST(MIN(days) FILTER (WHERE 2 * within >= n) AS INT) AS median_days,
       CAST(MIN(days) FILTER (WHERE 10 * within >= 9 * n) AS INT) AS p90_days,
       COUNT(*) FILTER (WHERE days > 7) AS slow_orders,
       COUNT(*) FILTER (WHERE NOT delivered AND status IN ('pending', 'shipped')) AS open_orders
FROM ranked GROUP BY order_month
""")

SALES_BY_WEATHER_SQL = _with_silver(r"""
WITH r AS (
  SELECT response_id, fetched_at, lower(regexp_replace(d.city, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) AS city,
         CASE WHEN regexp_full_match(d.date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(d.date AS DATE) END AS day,
         lower(regexp_replace(d.condition, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) AS condition
  FROM (SELECT *, unnest(data) AS d FROM weather_responses)
), days AS (
  SELECT city, day, condition FROM r WHERE city <> '' AND day IS NOT NULL AND condition <> ''
  QUALIFY row_number() OVER (PARTITION BY city, day ORDER BY fetched_at DESC NULLS LAST, response_id DESC NULLS LAST, condition) = 1
), t AS (
  SELECT condition, COUNT(DISTINCT (d.city, d.day)) AS city_days, COUNT(o.is_cancelled) AS orders,
         CAST(coalesce(SUM(CAST(ROUND(o.total_amount * 100) AS BIGINT)), 0) AS BIGINT) AS cents
  FROM days d LEFT JOIN (SELECT * FROM silver_orders WHERE NOT is_cancelled) o
    ON lower(regexp_replace(o.shipping_city, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) = d.city AND o.order_date = d.day
  GROUP BY condition
)
SELECT condition, city_days, orders, CAST(cents AS DOUBLE) / 100 AS revenue,
       CAST((200 * orders + city_days) // (2 * city_days) AS DOUBLE) / 100 AS orders_per_day,
       CAST((2 * cents + city_days) // (2 * city_days) AS DOUBLE) / 100 AS revenue_per_day
FROM t
""")

# Every month's books are made up anew from the rows landed before their close.
REVENUE_RESTATEMENTS_SQL = _with_silver(r"""
WITH months AS (
  SELECT DISTINCT date_trunc('month', d) AS month, date_trunc('month', d) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS close
  FROM (SELECT CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS d FROM bronze_orders)
  WHERE d IS NOT NULL
), reported AS (
  SELECT month, order_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS order_date,
         CASE WHEN lower(regexp_replace(status, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) = 'cancelled' THEN 0
              ELSE coalesce(CAST(ROUND(total_amount * 100) AS BIGINT), 0) END AS cents
  FROM bronze_orders JOIN months ON _ingested_at AT TIME ZONE 'UTC' < close
  QUALIFY row_number() OVER (PARTITION BY month, order_id ORDER BY _ingested_at DESC, _batch_id DESC, _source_file DESC,
                             customer_id DESC NULLS LAST, bronze_orders.order_date DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST) = 1
), landed AS (
  SELECT order_id, MIN(_ingested_at) AT TIME ZONE 'UTC' AS first FROM bronze_orders GROUP BY order_id
), parts AS (
  SELECT month, r.cents AS reported, 0 AS current, 0 AS late, CASE WHEN s.is_cancelled THEN r.cents ELSE 0 END AS cancelled
  FROM reported r JOIN silver_orders s ON r.order_id IS NOT DISTINCT FROM s.order_id WHERE date_trunc('month', r.order_date) = month
  UNION ALL
  SELECT month, 0, c, CASE WHEN first >= close THEN c ELSE 0 END, 0
  FROM (SELECT *, CASE WHEN is_cancelled THEN 0 ELSE coalesce(CAST(ROUND(total_amount * 100) AS BIGINT), 0) END AS c FROM silver_orders) s
  JOIN months ON date_trunc('month', s.order_date) = month JOIN landed l ON l.order_id IS NOT DISTINCT FROM s.order_id
)
SELECT strftime(month, '%Y-%m') AS order_month, CAST(SUM(reported) AS DOUBLE) / 100 AS reported_revenue,
       CAST(SUM(current) AS DOUBLE) / 100 AS current_revenue, CAST(SUM(late) AS DOUBLE) / 100 AS late_change,
       CAST(-SUM(cancelled) AS DOUBLE) / 100 AS cancelled_change,
       CAST(SUM(current) - SUM(reported) - SUM(late) + SUM(cancelled) AS DOUBLE) / 100 AS other_change
FROM parts GROUP BY month
""")

REFERENCE_SQL = {
    "delivery_times": DELIVERY_TIMES_SQL,
    "revenue_restatements": REVENUE_RESTATEMENTS_SQL,
    "sales_by_weather": SALES_BY_WEATHER_SQL,
}
