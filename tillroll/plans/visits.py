"""Visits to the web shop, put together from single requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import pct
from tillroll.functions.dates import utc_date
from tillroll.operators.ordered import null_safe_join, pin
from tillroll.plans.gold import SILVER_WEB_LOGS_SQL
from tillroll.plans.silver import Silver

#: The order of a visitor's requests.
TURN = ("event_time", "_source_file", "line_num")


def with_session_start(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Add ``session_start``: when the visit began that a request belongs to.

    A visitor's requests are compared hour by hour, so that even an address
    behind which half of all visitors sit is spread over many tasks. What an
    hour needs from those before it (the last request, the visit still open) is
    one row per visitor and hour. Requests without a time form one visit.
    """
    limit = gap_minutes * 60 * 1_000_000
    rows = requests.withColumn("_hour", F.floor(F.unix_micros("event_time") / 3_600_000_000))
    so_far = Window.partitionBy("ip", "_hour").orderBy(*TURN)
    gap = F.unix_micros("event_time") - F.unix_micros(F.lag("event_time").over(so_far))
    rows = rows.withColumn("_opened", F.when(gap > limit, F.col("event_time")))
    # Pinned, so that log lines are parsed and sorted once for what follows.
    rows = pin(rows.withColumn("_opened", F.max("_opened").over(so_far)))

    earlier = Window.partitionBy("ip").orderBy("_hour")
    hours = rows.groupBy("ip", "_hour").agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last"), F.max("_opened").alias("_opened_last")
    )
    pause = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(earlier))
    hours = hours.withColumn("_opens", F.when(F.coalesce(pause > limit, F.lit(True)), F.col("_first")))
    still_open = F.max(F.coalesce("_opened_last", "_opens")).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select(
        F.col("ip").alias("_ip"), F.col("_hour").alias("_at"), F.coalesce("_opens", still_open).alias("_open")
    )
    same = F.col("ip").eqNullSafe(F.col("_ip")) & F.col("_hour").eqNullSafe(F.col("_at"))
    return rows.join(hours, same).withColumn("session_start", F.coalesce("_opened", "_open")).drop(
        "_hour", "_opened", "_ip", "_at", "_open"
    )


def web_sessions(web: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: a visitor's requests without a pause of more than
    ``gap_minutes``, with the visit's length, errors, first and last page."""
    requests = with_session_start(web.select("ip", *TURN, "is_error", "endpoint"), gap_minutes)
    turn = F.struct(*TURN)
    return requests.groupBy("ip", "session_start").agg(
        F.max("event_time").alias("session_end"), F.count("*").alias("requests"), F.count_if("is_error").alias("errors"),
        F.min_by("endpoint", turn).alias("entry_endpoint"), F.max_by("endpoint", turn).alias("exit_endpoint"),
    )


def checkout_funnel(web: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per day: how many visits saw a product, then opened the cart, then went
    to the checkout, in this order and without an error.

    Each step is a minimum per visit, joined to the requests of the next step
    only, so a visit with very many requests is never sorted as a whole.
    Requests without a time belong to no day.
    """
    visit = ["ip", "session_start"]
    path = F.substring_index("endpoint", "?", 1)
    step = (
        F.when(F.coalesce("is_error", F.lit(False)), None)
        .when((path == "/products") | path.startswith("/products/"), "product").when(path == "/cart", "cart").when(path == "/checkout", "checkout")
    )
    requests = with_session_start(web.where(F.col("event_time").isNotNull()).select("ip", *TURN, step.alias("step")), gap_minutes)
    requests = pin(requests.select(*visit, "step", F.struct(*TURN).alias("turn")))

    def after(reached: DataFrame, name: str) -> DataFrame:
        """When the visits in ``reached`` first came to step ``name`` after that."""
        later = null_safe_join(requests.where(F.col("step") == name), reached, visit).where("turn > at")
        return later.groupBy(*visit).agg(F.min("turn").alias("at"))

    def daily(visits: DataFrame, count: str) -> DataFrame:
        return visits.groupBy(utc_date("session_start").alias("visit_date")).agg(F.count("*").alias(count))

    product = requests.where("step = 'product'").groupBy(*visit).agg(F.min("turn").alias("at"))
    cart = pin(after(product, "cart"))
    days = daily(requests.select(*visit).distinct(), "sessions")
    for reached, count in ((product, "product_sessions"), (cart, "cart_sessions"), (after(cart, "checkout"), "checkout_sessions")):
        days = days.join(daily(reached, count), "visit_date", "left").fillna(0, [count])
    return days.withColumn("conversion_pct", pct("checkout_sessions", "sessions"))


def checkout_funnel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return checkout_funnel(Silver(spark, source_dir).web_logs())


def web_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return web_sessions(Silver(spark, source_dir).web_logs())


# -- reference SQL (DuckDB dialect) over the landed tables ------------------

WEB_SESSIONS_SQL = f"""
WITH r AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER turn > INTERVAL 30 MINUTE, true) AS starts
  FROM ({SILVER_WEB_LOGS_SQL}) WINDOW turn AS (PARTITION BY ip ORDER BY event_time, _source_file, line_num)
), s AS (
  SELECT *, SUM(CAST(starts AS INT)) OVER (PARTITION BY ip ORDER BY event_time, _source_file, line_num ROWS UNBOUNDED PRECEDING) AS n FROM r
)
SELECT ip, MIN(event_time) AS session_start, MAX(event_time) AS session_end, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE is_error) AS errors,
       arg_min(endpoint, (event_time, _source_file, line_num)) AS entry_endpoint,
       arg_max(endpoint, (event_time, _source_file, line_num)) AS exit_endpoint
FROM s GROUP BY ip, n
"""

CHECKOUT_FUNNEL_SQL = f"""
WITH r AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER turn > INTERVAL 30 MINUTE, true) AS starts
  FROM ({SILVER_WEB_LOGS_SQL}) WHERE event_time IS NOT NULL WINDOW turn AS (PARTITION BY ip ORDER BY event_time, _source_file, line_num)
), s AS (
  SELECT *, SUM(CAST(starts AS INT)) OVER (PARTITION BY ip ORDER BY event_time, _source_file, line_num ROWS UNBOUNDED PRECEDING) AS n FROM r
), v AS (
  SELECT CAST(MIN(event_time) AT TIME ZONE 'UTC' AS DATE) AS visit_date,
         string_agg(CASE WHEN is_error THEN '' WHEN split_part(endpoint, '?', 1) = '/products' OR split_part(endpoint, '?', 1) LIKE '/products/%' THEN 'p'
                         WHEN split_part(endpoint, '?', 1) = '/cart' THEN 'c' WHEN split_part(endpoint, '?', 1) = '/checkout' THEN 'o' ELSE '' END,
                    '' ORDER BY event_time, _source_file, line_num) AS steps
  FROM s GROUP BY ip, n
)
SELECT visit_date, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE steps LIKE '%p%') AS product_sessions,
       COUNT(*) FILTER (WHERE steps LIKE '%p%c%') AS cart_sessions, COUNT(*) FILTER (WHERE steps LIKE '%p%c%o%') AS checkout_sessions,
       CAST((2000 * COUNT(*) FILTER (WHERE steps LIKE '%p%c%o%') + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10 AS conversion_pct
FROM v GROUP BY visit_date
"""

REFERENCE_SQL = {"web_sessions": WEB_SESSIONS_SQL, "checkout_funnel": CHECKOUT_FUNNEL_SQL}
