"""Customers over time, and lists of customers to write to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import ascii_digits, pct
from tillroll.functions.dates import year_month
from tillroll.operators.components import linked_groups
from tillroll.operators.dedup import latest_per_key
from tillroll.plans.gold import _with_silver
from tillroll.plans.quality import email_check
from tillroll.plans.silver import SILVER_CUSTOMERS_SQL, Silver, conform_customer_rows
from tillroll.sources.tables import Sources

PROFILE = ("full_name", "email", "phone", "city", "state", "country", "signup_date", "is_active")


def customer_history(bronze: DataFrame) -> DataFrame:
    """One row per period in which a customer's profile stayed the same.

    Rows that land at the same moment count once, and those that repeat the
    profile before them start no period. Periods follow each other without gaps.
    """
    landed = latest_per_key(bronze, ["customer_id", "_ingested_at"], ["_batch_id", "_source_file"])
    rows = conform_customer_rows(landed).select("customer_id", "_ingested_at", *PROFILE)
    w = Window.partitionBy("customer_id").orderBy("_ingested_at")
    profile = F.struct(*PROFILE)
    changes = rows.withColumn("_same", profile.eqNullSafe(F.lag(profile).over(w))).where(~F.col("_same"))
    until = F.lead("_ingested_at").over(w)
    return changes.select(
        "customer_id", F.row_number().over(w).alias("version"), *PROFILE, F.col("_ingested_at").alias("valid_from"),
        until.alias("valid_to"), until.isNull().alias("is_current"),
    )


def recall_notice_list(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame, pattern: str = "%blender%"
) -> DataFrame:
    """Every customer with an active order of a product whose name matches
    ``pattern`` (``%`` for any text, ``_`` for one character, any case), once."""
    recalled = products.where(F.col("product_name").ilike(pattern.replace("\\", "\\\\"))).select("product_id")
    sold = lines.select("order_id", "product_id").join(recalled, "product_id", "left_semi")
    buyers = orders.where(~F.col("is_cancelled")).select("order_id", "customer_id").join(sold, "order_id", "left_semi")
    return customers.select("customer_id", "full_name", "email", "phone").join(buyers, "customer_id", "left_semi")


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per signup month and months since then: how many of the cohort's
    customers placed an active order, and their share."""
    signed_up = customers.where(F.col("signup_date").isNotNull())
    sizes = signed_up.groupBy(year_month("signup_date").alias("signup_month")).agg(F.count("*").alias("cohort_size"))
    bought = orders.where(~F.col("is_cancelled")).select("customer_id", F.trunc("order_date", "month").alias("_bought")).distinct()
    months = F.months_between("_bought", F.trunc("signup_date", "month")).cast("int")
    active = (
        bought.join(signed_up.select("customer_id", "signup_date"), "customer_id")
        .select(year_month("signup_date").alias("signup_month"), months.alias("month_number"))
        .where("month_number >= 0").groupBy("signup_month", "month_number").agg(F.count("*").alias("active_customers"))
    )
    return active.join(sizes, "signup_month").select(
        "signup_month", "month_number", "cohort_size", "active_customers", pct("active_customers", "cohort_size").alias("retention_pct")
    )


def master_customer_ids(customers: DataFrame) -> DataFrame:
    """Which accounts belong to one person, and that person's master id.

    Accounts with the same valid email address or the same ten-digit phone
    number are one person's, also through any chain of other accounts. Each
    value links its accounts to the smallest of them, so a number that very
    many share makes as many links as it has accounts, not pairs. An account
    without an id stays alone.
    """
    digits = ascii_digits(F.col("phone"))
    email = F.when(email_check(F.col("email")) == "valid", F.concat(F.lit("@"), "email"))
    phone = F.when(F.length(digits) == 10, digits)
    values = customers.where(F.col("customer_id").isNotNull()).select("customer_id", F.explode(F.array_compact(F.array(email, phone))).alias("value"))
    smallest = values.groupBy("value").agg(F.min("customer_id").alias("_to"), F.count("*").alias("_n")).where("_n > 1")
    people = linked_groups(values.join(smallest, "value"), "customer_id", "_to")
    sizes = people.groupBy("first").agg((F.count("*") + 1).alias("accounts"))
    owner = people.withColumnRenamed("member", "customer_id")
    return (
        customers.select("customer_id").join(owner, "customer_id", "left")
        .select("customer_id", F.coalesce("first", "customer_id").alias("master_id"))
        .join(sizes.withColumnRenamed("first", "master_id"), "master_id", "left")
        .select("customer_id", "master_id", F.coalesce("accounts", F.lit(1)).alias("accounts"))
    )


def master_customer_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return master_customer_ids(Silver(spark, source_dir).customers())


def customer_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_history(Sources(spark, source_dir).customers)


def recall_notice_list_job(spark: SparkSession, source_dir: str, pattern: str = "%blender%") -> DataFrame:
    s = Silver(spark, source_dir)
    return recall_notice_list(s.customers(), s.order_amounts(), s.lines(), s.products(), pattern)


def cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return cohort_retention(s.customers(), s.order_amounts())


# -- reference SQL (DuckDB dialect) over the landed tables ------------------

_PROFILE = ", ".join(PROFILE)

# Each landing moment stands for a customer of its own, so that the silver rules apply to it.
_LANDED = SILVER_CUSTOMERS_SQL.replace("SELECT customer_id,", "SELECT customer_id, _ingested_at,", 1).replace(
    "PARTITION BY customer_id", "PARTITION BY customer_id, _ingested_at"
)

CUSTOMER_HISTORY_SQL = f"""
WITH landed AS ({_LANDED}),
changes AS (
  SELECT * FROM landed WINDOW turn AS (PARTITION BY customer_id ORDER BY _ingested_at)
  QUALIFY row_number() OVER turn = 1 OR row({_PROFILE}) IS DISTINCT FROM lag(row({_PROFILE})) OVER turn
)
SELECT customer_id, CAST(row_number() OVER turn AS INT) AS version, {_PROFILE}, _ingested_at AS valid_from,
       lead(_ingested_at) OVER turn AS valid_to, lead(_ingested_at) OVER turn IS NULL AS is_current
FROM changes WINDOW turn AS (PARTITION BY customer_id ORDER BY _ingested_at)
"""

RECALL_NOTICE_LIST_SQL = _with_silver("""
SELECT customer_id, full_name, email, phone FROM silver_customers WHERE customer_id IN (
  SELECT o.customer_id FROM silver_orders o JOIN silver_lines l USING (order_id) JOIN silver_products p USING (product_id)
  WHERE NOT o.is_cancelled AND p.product_name ILIKE '%blender%')
""")

COHORT_RETENTION_SQL = _with_silver("""
WITH sizes AS (
  SELECT strftime(signup_date, '%Y-%m') AS signup_month, COUNT(*) AS n FROM silver_customers WHERE signup_date IS NOT NULL GROUP BY ALL
), active AS (
  SELECT strftime(c.signup_date, '%Y-%m') AS signup_month, c.customer_id,
         CAST(date_diff('month', date_trunc('month', c.signup_date), date_trunc('month', o.order_date)) AS INT) AS month_number
  FROM silver_orders o JOIN silver_customers c USING (customer_id) WHERE NOT o.is_cancelled AND o.order_date IS NOT NULL
)
SELECT signup_month, month_number, ANY_VALUE(n) AS cohort_size, COUNT(DISTINCT customer_id) AS active_customers,
       CAST((2000 * COUNT(DISTINCT customer_id) + ANY_VALUE(n)) // (2 * ANY_VALUE(n)) AS DOUBLE) / 10 AS retention_pct
FROM active JOIN sizes USING (signup_month) WHERE month_number >= 0 GROUP BY signup_month, month_number
""")

REFERENCE_SQL = {
    "customer_history": CUSTOMER_HISTORY_SQL,
    "recall_notice_list": RECALL_NOTICE_LIST_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
}
