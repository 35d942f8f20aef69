"""Silver layer: typed, cleaned, one row per business key.

Each conform function takes the bronze DataFrame and returns the silver one;
bronze lineage columns are dropped and ``_silver_loaded_at`` records the run
time. Deduplication keeps the latest landed version of a key (greatest
``_ingested_at``, then ``_batch_id``, then ``_source_file``), reduced per map
task before the shuffle.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions import (
    exact,
    half_up_ratio,
    iso_date,
    lower_trim,
    money,
    strip_ws,
    title_words,
    upper_trim,
)
from tillroll.functions.dates import iso_instant, utc_midnight
from tillroll.operators.dedup import LANDING_ORDER, latest_landed, latest_per_key
from tillroll.operators.ordered import ordered_scan, tie_rank
from tillroll.sources.catalog import stored
from tillroll.sources.tables import Sources

# The logical run time and as-of date of a scheduled run. Jobs take both as
# arguments so that a rerun over the same inputs writes the same tables.
DEFAULT_RUN_AT = datetime(2025, 1, 1, tzinfo=timezone.utc)
DEFAULT_AS_OF = date(2025, 1, 1)

# Payment method codes as the order system writes them, with display names.
PAYMENT_METHODS = {
    "credit_card": "Credit Card",
    "debit_card": "Debit Card",
    "paypal": "PayPal",
    "bank_transfer": "Bank Transfer",
    "cash": "Cash",
}

TRUE_WORDS_CUSTOMER = ("true", "1", "yes")
TRUE_WORDS_PRODUCT = ("true", "1")


def loaded_at(run_at: datetime | None) -> Column:
    """The run time as a timestamp literal."""
    return F.lit(run_at or DEFAULT_RUN_AT).cast("timestamp")


def _flag(col: str, true_words: tuple[str, ...]) -> Column:
    return F.coalesce(lower_trim(col).isin(*true_words), F.lit(False))


SILVER_CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "full_name", "email", "phone", "city", "state", "country", "signup_date", "is_active",
]


def conform_customer_rows(bronze: DataFrame) -> DataFrame:
    """Clean customer rows without deduplicating them: trimmed names, lower-case
    e-mail, capitalised city, upper-case state, parsed signup date, active flag."""
    first, last = strip_ws("first_name"), strip_ws("last_name")
    no_name = first.isNull() & last.isNull()
    return bronze.withColumns({
        "first_name": first,
        "last_name": last,
        "full_name": F.when(no_name, F.lit(None).cast("string")).otherwise(F.concat_ws(" ", first, last)),
        "email": lower_trim("email"),
        "city": title_words(strip_ws("city")),
        "state": upper_trim("state"),
        "signup_date": iso_date(strip_ws("signup_date")),
        "is_active": _flag("is_active", TRUE_WORDS_CUSTOMER),
    })


def silver_customers(bronze: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Latest version of each customer, cleaned."""
    rows = conform_customer_rows(latest_landed(bronze, ["customer_id"]))
    return rows.select(*SILVER_CUSTOMER_COLUMNS, loaded_at(run_at).alias("_silver_loaded_at"))


def is_cancelled(status: Column) -> Column:
    """Whether a normalised status is ``cancelled``; an order without a status is active."""
    return F.coalesce(status == F.lit("cancelled"), F.lit(False))


def order_status_columns(status: Column, amount: Column, payment_method: Column) -> dict[str, Column]:
    """Columns derived from an order's final status, amount and payment method."""
    clean = F.coalesce(
        F.element_at(F.create_map(*[F.lit(x) for kv in PAYMENT_METHODS.items() for x in kv]), payment_method),
        payment_method,
    )
    return {
        "is_cancelled": is_cancelled(status),
        "order_value_tier": F.when(amount >= 200, "high").when(amount >= 100, "medium").otherwise("low"),
        "payment_method_clean": clean,
    }


SILVER_ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "status",
    "payment_method",
    "total_amount",
    "shipping_city",
    "is_cancelled",
    "order_value_tier",
    "payment_method_clean",
]


def conform_order_rows(bronze: DataFrame) -> DataFrame:
    """Type and clean order rows without deduplicating them."""
    typed = bronze.withColumns({"order_date": iso_date("order_date"), "status": lower_trim("status")})
    return typed.withColumns(order_status_columns(F.col("status"), F.col("total_amount"), F.col("payment_method")))


def silver_orders(bronze: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Latest version of each order, typed and normalised, with the cancellation
    flag, value tier and display payment method."""
    latest = latest_landed(bronze, ["order_id"])
    return conform_order_rows(latest).select(*SILVER_ORDER_COLUMNS, loaded_at(run_at).alias("_silver_loaded_at"))


def order_amounts(bronze: DataFrame) -> DataFrame:
    """Latest version of each order with only what sales figures need, so that
    deduplication neither reads nor sorts addresses and payment methods."""
    narrow = bronze.select("order_id", "customer_id", "order_date", "status", "total_amount", *LANDING_ORDER)
    status = lower_trim("status")
    return latest_landed(narrow, ["order_id"]).select(
        "order_id",
        "customer_id",
        iso_date("order_date").alias("order_date"),
        status.alias("status"),
        "total_amount",
        is_cancelled(status).alias("is_cancelled"),
    )


def conformed_order_lines(bronze: DataFrame) -> DataFrame:
    """Order lines deduplicated by ``item_id`` with their net ``line_total``.

    ``line_total = quantity * unit_price * (1 - discount_pct / 100)`` in exact
    decimals, rounded half-up to cents; a NULL discount counts as 0.
    """
    lines = latest_landed(bronze, ["item_id"]).drop("_source_file", "_ingested_at", "_batch_id")
    discount = F.coalesce(F.col("discount_pct"), F.lit(0.0))
    gross = F.col("quantity").cast(DecimalType(10, 0)) * F.col("unit_price").cast(DecimalType(18, 2))
    net = gross * (F.lit(100).cast(DecimalType(3, 0)) - discount.cast(DecimalType(5, 2))) / F.lit(100).cast(DecimalType(3, 0))
    return lines.withColumns({"discount_pct": discount, "line_total": money(net)})


def _cents(col: str) -> Column:
    return (exact(col) * 100).cast("long")


def silver_order_items(bronze: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Order lines with their rank inside the order and a running order total.

    An order's lines are few and take plain windows. The lines without an
    order id form one large group, which ``ordered_scan`` spreads over tasks.
    """
    lines = conformed_order_lines(bronze)
    cents, counted = _cents("line_total"), F.col("line_total").isNotNull().cast("long")
    order = Window.partitionBy("order_id")
    so_far = order.orderBy("item_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = lines.where(F.col("order_id").isNotNull()).select(
        "*",
        F.rank().over(order.orderBy(F.col("line_total").desc_nulls_last())).alias("rank_in_order"),
        F.sum(cents).over(so_far).alias("_run_cents"),
        F.sum(counted).over(so_far).alias("_run_n"),
    )
    loose = lines.where(F.col("order_id").isNull())
    by_total = ordered_scan(loose, [], [F.col("line_total").desc_nulls_last(), F.col("item_id")])
    ranked = tie_rank(by_total, [], ["line_total"], rank_col="rank_in_order").drop("_pos")
    loose = ordered_scan(ranked, [], [F.col("item_id")], sums={"_run_cents": cents, "_run_n": counted}).drop("_pos")
    running = known.unionByName(loose)
    return running.select(
        "item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount_pct",
        "line_total",
        F.col("rank_in_order").cast("int").alias("rank_in_order"),
        F.when(F.col("_run_n") > 0, (F.col("_run_cents").cast(DecimalType(38, 0)) / 100).cast("double")).alias(
            "running_order_total"
        ),
        loaded_at(run_at).alias("_silver_loaded_at"),
    )


def silver_products(bronze: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Latest version of each product, with trimmed names, upper-case category
    and SKU and an availability flag."""
    p = latest_landed(bronze, ["product_id"])
    return p.select(
        "product_id",
        strip_ws("product_name").alias("product_name"),
        upper_trim("category").alias("category"),
        strip_ws("brand").alias("brand"),
        "unit_price",
        _flag("is_available", TRUE_WORDS_PRODUCT).alias("is_available"),
        upper_trim("sku").alias("sku"),
        loaded_at(run_at).alias("_silver_loaded_at"),
    )


def silver_inventory(bronze: DataFrame, as_of: date = DEFAULT_AS_OF, run_at: datetime | None = None) -> DataFrame:
    """Latest snapshot per product and warehouse, with a low-stock flag and the
    age in days at ``as_of``."""
    typed = bronze.withColumns({"warehouse_id": upper_trim("warehouse_id"), "last_updated": iso_date("last_updated")})
    latest = latest_per_key(typed, ["product_id", "warehouse_id"], ["last_updated", "_ingested_at", "_batch_id", "_source_file"])
    return latest.select(
        "product_id",
        "warehouse_id",
        "stock_qty",
        "reorder_level",
        "last_updated",
        (F.col("stock_qty") <= F.col("reorder_level")).alias("is_low_stock"),
        F.datediff(F.lit(as_of), F.col("last_updated")).alias("days_since_update"),
        loaded_at(run_at).alias("_silver_loaded_at"),
    )


def _dotted_number(col: Column) -> Column:
    text = strip_ws(col)
    return F.when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), text.cast("double"))


def silver_stores(bronze: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Latest version of each store, with clean text, dotted-decimal coordinates
    and the opening date."""
    s = latest_landed(bronze, ["store_id"])
    return s.select(
        "store_id",
        strip_ws("store_name").alias("store_name"),
        title_words(strip_ws("city")).alias("city"),
        upper_trim("state").alias("state"),
        _dotted_number(F.col("lat")).alias("lat"),
        _dotted_number(F.col("lon")).alias("lon"),
        iso_date("opened_date").alias("opened_date"),
        loaded_at(run_at).alias("_silver_loaded_at"),
    )


def silver_web_logs(parsed: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Parsed access log rows with clean endpoint and method, an error flag and
    the response size in kilobytes. Every parsed line stays a row."""
    return parsed.select(
        "_source_file",
        "line_num",
        "ip",
        "user",
        "event_time",
        F.upper("method").alias("method"),
        strip_ws("endpoint").alias("endpoint"),
        "status_code",
        "response_size",
        "referrer",
        "user_agent",
        (F.col("status_code") >= 400).alias("is_error"),
        half_up_ratio(exact("response_size"), F.lit(1024), 2).alias("response_kb"),
        loaded_at(run_at).alias("_silver_loaded_at"),
    )


def silver_weather(file_rows: DataFrame, live_rows: DataFrame) -> DataFrame:
    """The latest reading per city over the file feed and the live feed."""
    file_day = iso_date("date")
    from_file = file_rows.select(
        F.col("city"),
        F.lit("file").alias("feed"),
        F.coalesce(utc_midnight(file_day), iso_instant("_api_fetched_at")).alias("reading_time"),
        "temp_c",
        "humidity_pct",
        F.lit(None).cast("double").alias("wind_kmh"),
        F.lit(None).cast("int").alias("weather_code"),
        strip_ws("condition").alias("condition"),
    )
    from_live = live_rows.select(
        F.col("city"),
        F.lit("live").alias("feed"),
        F.col("fetched_at").alias("reading_time"),
        "temp_c",
        "humidity_pct",
        "wind_kmh",
        "weather_code",
        F.lit(None).cast("string").alias("condition"),
    )
    readings = from_file.unionByName(from_live).withColumn("city", title_words(strip_ws("city")))
    readings = readings.where(F.col("city").isNotNull() & (F.col("city") != ""))
    latest = latest_per_key(readings, ["city"], ["reading_time", F.col("feed") == "live", "temp_c"])
    return latest.select("city", "feed", "reading_time", "temp_c", "humidity_pct", "wind_kmh", "weather_code", "condition")


class Silver:
    """Silver views of one data set folder, built lazily from its bronze tables."""

    def __init__(self, spark: SparkSession, source_dir: str, run_at: datetime | None = None, as_of: date = DEFAULT_AS_OF):
        self.src = Sources(spark, source_dir)
        self.run_at = run_at or DEFAULT_RUN_AT
        self.as_of = as_of

    def customers(self) -> DataFrame:
        return silver_customers(self.src.customers, self.run_at)

    def orders(self) -> DataFrame:
        return silver_orders(self.src.orders, self.run_at)

    def order_amounts(self) -> DataFrame:
        return order_amounts(self.src.orders)

    def lines(self) -> DataFrame:
        """Deduplicated order lines with ``line_total`` (no per-order positions)."""
        return conformed_order_lines(self.src.order_items)

    def order_items(self) -> DataFrame:
        return silver_order_items(self.src.order_items, self.run_at)

    def products(self) -> DataFrame:
        return silver_products(self.src.products, self.run_at)

    def inventory(self) -> DataFrame:
        return silver_inventory(self.src.inventory, self.as_of, self.run_at)

    def stores(self) -> DataFrame:
        return silver_stores(self.src.stores, self.run_at)

    def web_logs(self) -> DataFrame:
        from tillroll.plans.logs import parse_web_access_log

        return silver_web_logs(parse_web_access_log(self.src.web_logs), self.run_at)

    def weather(self) -> DataFrame:
        from tillroll.plans.api import live_weather_current
        from tillroll.plans.landing import land_weather_envelope

        return silver_weather(land_weather_envelope(self.src.weather_responses), live_weather_current(self.src.api_responses))


@stored("silver.customers")
def silver_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Silver(spark, source_dir).customers()


@stored("silver.orders")
def silver_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Silver(spark, source_dir).orders()


@stored("silver.order_items")
def silver_order_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Silver(spark, source_dir).order_items()


@stored("silver.products")
def silver_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Silver(spark, source_dir).products()


@stored("silver.inventory")
def silver_inventory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Silver(spark, source_dir).inventory()


@stored("silver.stores")
def silver_stores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Silver(spark, source_dir).stores()


@stored("silver.web_logs")
def silver_web_logs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Silver(spark, source_dir).web_logs()


@stored("silver.weather")
def silver_weather_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Silver(spark, source_dir).weather()


# Reference SQL (DuckDB dialect) for silver orders over the landed
# ``bronze_orders`` table, used to cross-check the DataFrame job.
SILVER_ORDERS_SQL = r"""
SELECT order_id, customer_id,
       CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END AS order_date,
       lower(regexp_replace(status, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS status,
       payment_method, total_amount, shipping_city,
       coalesce(lower(regexp_replace(status, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) = 'cancelled', false) AS is_cancelled,
       CASE WHEN total_amount >= 200 THEN 'high' WHEN total_amount >= 100 THEN 'medium' ELSE 'low' END AS order_value_tier,
       CASE payment_method WHEN 'credit_card' THEN 'Credit Card' WHEN 'debit_card' THEN 'Debit Card'
            WHEN 'paypal' THEN 'PayPal' WHEN 'bank_transfer' THEN 'Bank Transfer' WHEN 'cash' THEN 'Cash'
            ELSE payment_method END AS payment_method_clean,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS _silver_loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY _ingested_at DESC, _batch_id DESC, _source_file DESC, customer_id DESC NULLS LAST,
             order_date DESC NULLS LAST, status DESC NULLS LAST, payment_method DESC NULLS LAST,
             total_amount DESC NULLS LAST, shipping_city DESC NULLS LAST) AS _rn
  FROM bronze_orders
) WHERE _rn = 1
"""

_WS_SQL = r"'^[\s\x{00A0}]+|[\s\x{00A0}]+$'"


def _strip_sql(col: str) -> str:
    return f"regexp_replace({col}, {_WS_SQL}, '', 'g')"


def _title_sql(expr: str) -> str:
    return f"array_to_string(list_transform(string_split(lower({expr}), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ')"


def _latest_sql(table: str, key: list[str], order: list[str], others: list[str]) -> str:
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in others)
    lead = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    return (f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {lead}, {ties}) AS _rn "
            f"FROM {table}) WHERE _rn = 1)")


SILVER_CUSTOMERS_SQL = f"""
SELECT customer_id, {_strip_sql('first_name')} AS first_name, {_strip_sql('last_name')} AS last_name,
       CASE WHEN first_name IS NULL AND last_name IS NULL THEN NULL
            ELSE concat_ws(' ', {_strip_sql('first_name')}, {_strip_sql('last_name')}) END AS full_name,
       lower({_strip_sql('email')}) AS email, phone, {_title_sql(_strip_sql('city'))} AS city,
       upper({_strip_sql('state')}) AS state, country,
       CASE WHEN regexp_full_match({_strip_sql('signup_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST({_strip_sql('signup_date')} AS DATE) END AS signup_date,
       coalesce(lower({_strip_sql('is_active')}) IN ('true', '1', 'yes'), false) AS is_active,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS _silver_loaded_at
FROM {_latest_sql('bronze_customers', ['customer_id'], ['_ingested_at', '_batch_id', '_source_file'],
                  ['first_name', 'last_name', 'email', 'phone', 'city', 'state', 'country', 'signup_date', 'is_active'])}
"""

SILVER_PRODUCTS_SQL = f"""
SELECT product_id, {_strip_sql('product_name')} AS product_name, upper({_strip_sql('category')}) AS category,
       {_strip_sql('brand')} AS brand, unit_price,
       coalesce(lower({_strip_sql('is_available')}) IN ('true', '1'), false) AS is_available,
       upper({_strip_sql('sku')}) AS sku, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS _silver_loaded_at
FROM {_latest_sql('bronze_products', ['product_id'], ['_ingested_at', '_batch_id', '_source_file'],
                  ['product_name', 'category', 'brand', 'unit_price', 'is_available', 'sku'])}
"""

# Deduplicated order lines with line_total: the exact product
# quantity * price * (100 - discount) carries 4 decimals and equals cents,
# so rounding it to a whole number rounds the line total half-up to cents.
SILVER_LINES_SQL = f"""
SELECT item_id, order_id, product_id, quantity, unit_price, coalesce(discount_pct, 0.0) AS discount_pct,
       CAST(ROUND(CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(18,2))
                  * (100 - CAST(coalesce(discount_pct, 0.0) AS DECIMAL(5,2))), 0) AS DOUBLE) / 100 AS line_total
FROM {_latest_sql('bronze_order_items', ['item_id'], ['_ingested_at', '_batch_id', '_source_file'],
                  ['order_id', 'product_id', 'quantity', 'unit_price', 'discount_pct'])}
"""


REFERENCE_SQL = {
    "silver_orders": SILVER_ORDERS_SQL,
    "silver_customers": SILVER_CUSTOMERS_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
}
