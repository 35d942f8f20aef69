"""Order and customer behaviour: sets, sequences, rankings and distributions.

Per-customer sequence questions (first crossing, next larger order, first
unique product) are answered from skew-safe positions or partial
aggregates, because one customer can place a large share of all orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import exact, money, utc_date, words, year_month
from tillroll.operators.ordered import ordered_scan, tie_rank, tile, with_group_size
from tillroll.operators.sequences import steps_to_next_greater
from tillroll.plans.silver import Silver


def _cents(col: str):
    return (exact(col) * 100).cast("long")


def customer_sides(orders: DataFrame) -> DataFrame:
    """Per customer: whether they bought (an active order) and whether they
    cancelled, from one partial aggregate."""
    o = orders.where(F.col("customer_id").isNotNull())
    return o.groupBy("customer_id").agg(
        F.max(F.col("is_cancelled") == F.lit(False)).alias("_buyer"),
        F.max(F.col("is_cancelled") == F.lit(True)).alias("_canceller"),
    ).fillna(False, subset=["_buyer", "_canceller"])


def buyers_and_cancellers(orders: DataFrame) -> DataFrame:
    """Customers with an active order who also cancelled one."""
    return customer_sides(orders).where(F.col("_buyer") & F.col("_canceller")).select("customer_id")


def buyers_never_cancelled(orders: DataFrame) -> DataFrame:
    """Customers with an active order who never cancelled."""
    return customer_sides(orders).where(F.col("_buyer") & ~F.col("_canceller")).select("customer_id")


def one_sided_customers(orders: DataFrame) -> DataFrame:
    """Customers who only bought or only cancelled, labelled with their side."""
    s = customer_sides(orders)
    return s.where(F.col("_buyer") != F.col("_canceller")).select(
        "customer_id", F.when(F.col("_buyer"), "buyer_only").otherwise("canceller_only").alias("side")
    )


def snapshot_diff(previous: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Label each key of two snapshots ``new``, ``deleted`` or ``retained``."""
    p = previous.select(key).distinct().withColumn("_p", F.lit(True))
    c = current.select(key).distinct().withColumn("_c", F.lit(True))
    j = p.join(c, key, "full")
    return j.select(
        key, F.when(F.col("_p") & F.col("_c"), "retained").when(F.col("_c"), "new").otherwise("deleted").alias("change")
    )


def order_customer_mismatches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders without a known customer and customers without orders, each with the reason."""
    ids = customers.select("customer_id")
    orphan_orders = orders.join(ids, "customer_id", "left_anti").select(
        "order_id", "customer_id", F.lit("order without customer").alias("reason")
    )
    buyers = orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    idle = ids.join(buyers, "customer_id", "left_anti").select(
        F.lit(None).cast("string").alias("order_id"), "customer_id", F.lit("customer without orders").alias("reason")
    )
    return orphan_orders.unionByName(idle)


def top_orders_per_state_month(orders: DataFrame, customers: DataFrame, n: int = 2) -> DataFrame:
    """Orders with the ``n`` highest distinct amounts per (state, month).

    The dense-rank filter plans as a partial ``WindowGroupLimit`` before the
    shuffle, so each map task forwards only its top rows per group.
    """
    o = orders.where(
        (F.col("is_cancelled") == F.lit(False)) & F.col("customer_id").isNotNull()
        & F.col("order_date").isNotNull() & F.col("total_amount").isNotNull()
    )
    j = o.join(customers.select("customer_id", "state"), "customer_id").withColumn("year_month", year_month("order_date"))
    w = Window.partitionBy("state", "year_month").orderBy(F.desc("total_amount"))
    ranked = j.withColumn("amount_rank", F.dense_rank().over(w).cast("int"))
    return ranked.where(F.col("amount_rank") <= n).select("state", "year_month", "order_id", "customer_id", "total_amount", "amount_rank")


def orders_global_rank(orders: DataFrame) -> DataFrame:
    """Every order ranked by amount over the whole table: unique position, tie-
    sharing rank and decile."""
    o = orders.where(F.col("total_amount").isNotNull()).select("order_id", "total_amount")
    scan = ordered_scan(o, [], [F.col("total_amount").desc(), F.col("order_id")], pos_col="position")
    ranked = tie_rank(scan, [], ["total_amount"], pos_col="position", rank_col="amount_rank")
    sized = with_group_size(ranked, [], pos_col="position")
    return sized.select("order_id", "total_amount", "position", "amount_rank", tile(F.col("position"), F.col("_n"), 10).alias("decile"))


def first_spend_crossing(orders: DataFrame, limit: float = 1000.0) -> DataFrame:
    """Per customer, the first active order at which running spend goes strictly above ``limit``."""
    o = orders.where(
        (F.col("is_cancelled") == F.lit(False)) & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    ).select("customer_id", "order_id", "order_date", "total_amount")
    scan = ordered_scan(o, ["customer_id"], [F.col("order_date"), F.col("order_id")], sums={"_run": _cents("total_amount")})
    over = scan.where(F.col("_run") > F.lit(round(limit * 100)))
    first = over.groupBy("customer_id").agg(F.min(F.struct("_pos", "order_id", "order_date", "_run")).alias("_f"))
    return first.select(
        "customer_id",
        F.col("_f.order_id").alias("order_id"),
        F.col("_f.order_date").alias("order_date"),
        (F.col("_f._run").cast("decimal(38,0)") / 100).cast("double").alias("running_total"),
        F.col("_f._pos").cast("int").alias("orders_needed"),
    )


def steps_to_next_greater_order(orders: DataFrame) -> DataFrame:
    """For each active order, how many orders later the customer places a
    strictly larger one (0 if never)."""
    o = orders.where(
        (F.col("is_cancelled") == F.lit(False)) & F.col("customer_id").isNotNull()
        & F.col("order_date").isNotNull() & F.col("total_amount").isNotNull()
    ).select("customer_id", "order_id", "order_date", "total_amount")
    s = steps_to_next_greater(o, ["customer_id"], ["order_date", "order_id"], "total_amount")
    return s.select("customer_id", "order_id", "total_amount", "steps")


def first_seen_requests(web: DataFrame) -> DataFrame:
    """The first request of each client IP (by time, file and line), with its request count."""
    agg = web.groupBy("ip").agg(
        F.min(F.struct(F.col("event_time").isNull(), "event_time", "_source_file", "line_num", "endpoint", "status_code")).alias("_f"),
        F.count("*").alias("requests"),
    )
    return agg.select("ip", F.col("_f.event_time").alias("first_seen"), F.col("_f.endpoint").alias("endpoint"),
                      F.col("_f.status_code").alias("status_code"), "requests")


def first_unique_product(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer, the earliest product bought on exactly one of their lines
    (NULL if every product repeats)."""
    o = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select("order_id", "customer_id", "order_date")
    l = lines.join(o, "order_id").select("customer_id", "product_id", "order_date", "order_id", "item_id")
    per = l.groupBy("customer_id", "product_id").agg(
        F.count("*").alias("_n"), F.min(F.struct("order_date", "order_id", "item_id")).alias("_first")
    )
    best = per.groupBy("customer_id").agg(
        F.min(F.when(F.col("_n") == 1, F.struct(F.col("_first").alias("k"), F.col("product_id").alias("p")))).alias("_b")
    )
    return best.select("customer_id", F.col("_b.p").alias("product_id"), F.col("_b.k.order_date").alias("first_date"))


def nth_highest_order_amount(orders: DataFrame, n: int = 2) -> DataFrame:
    """The n-th largest distinct amount: the distinct amounts are cut to the
    top ``n`` by a sort-and-limit, then reduced to one row."""
    top = orders.where(F.col("total_amount").isNotNull()).select("total_amount").distinct().orderBy(F.desc("total_amount")).limit(n)
    agg = top.agg(F.count("*").alias("_k"), F.min("total_amount").alias("_min"))
    return agg.select(F.lit(n).cast("int").alias("n"), F.when(F.col("_k") >= n, F.col("_min")).alias("amount"))


def first_n_valid_orders(orders: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` valid orders by date, each with the number of invalid
    orders passed before it."""
    o = orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date", "total_amount", "customer_id")
    valid = F.col("customer_id").isNotNull() & F.coalesce(F.col("total_amount") > 0, F.lit(False))
    o = o.withColumn("_valid", valid)
    # Only rows up to the n-th valid one matter: find that cut with a top-n.
    cut = o.where("_valid").select(F.struct("order_date", "order_id").alias("_k")).orderBy("_k").limit(n).agg(F.max("_k").alias("_cut"))
    head = o.crossJoin(F.broadcast(cut)).where(F.struct("order_date", "order_id") <= F.col("_cut"))
    scan = ordered_scan(
        head, [], [F.col("order_date"), F.col("order_id")],
        sums={"_nvalid": F.col("_valid").cast("long"), "_ninvalid": (~F.col("_valid")).cast("long")},
    )
    return scan.where("_valid").select(
        F.col("_nvalid").cast("int").alias("position"), "order_id", "order_date", "total_amount", F.col("_ninvalid").alias("skipped_before")
    )


def assign_export_chunks(lines: DataFrame, size: int = 10000) -> DataFrame:
    """Order lines numbered by item id and cut into export chunks of ``size`` rows."""
    scan = ordered_scan(lines.select("item_id"), [], [F.col("item_id")], pos_col="row_num")
    return scan.select("item_id", "row_num", F.floor((F.col("row_num") - 1) / size).cast("long").alias("chunk"))


def orders_page(orders: DataFrame, limit: int = 50, offset: int = 100) -> DataFrame:
    """One page of orders by amount; the sort-limit keeps only ``offset +
    limit`` rows per task."""
    return (
        orders.select("order_id", "total_amount", "order_date")
        .orderBy(F.desc_nulls_last("total_amount"), "order_id")
        .offset(offset)
        .limit(limit)
    )


def product_word_counts(products: DataFrame) -> DataFrame:
    """Word frequencies over product names, case-insensitive, with the number of
    products using each word."""
    w = products.where(F.col("product_name").isNotNull()).select(
        "product_id", F.explode(words(F.lower("product_name"))).alias("word")
    )
    return w.groupBy("word").agg(F.count("*").alias("occurrences"), F.count_distinct("product_id").alias("products"))


def order_value_histogram(orders: DataFrame, width: float = 50.0) -> DataFrame:
    """Count and revenue of active orders per fixed-width amount bucket."""
    o = orders.where((F.col("is_cancelled") == F.lit(False)) & F.col("total_amount").isNotNull())
    bucket = (F.floor(F.col("total_amount") / width) * width).cast("double")
    agg = o.groupBy(bucket.alias("bucket_start")).agg(F.count("*").alias("orders"), F.sum(exact("total_amount")).alias("_rev"))
    return agg.select("bucket_start", "orders", money("_rev").alias("revenue"))


def customer_order_sequences(orders: DataFrame) -> DataFrame:
    """Each customer's order ids in date order. The list is the result, so a
    customer's ids meet in one row; partial lists are merged map-side."""
    o = orders.where(F.col("customer_id").isNotNull())
    agg = o.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("order_date").isNull().alias("a"), F.col("order_date").alias("b"), F.col("order_id").alias("c")))).alias("_s")
    )
    return agg.select("customer_id", F.transform("_s", lambda x: x["c"]).alias("order_ids"), F.size("_s").cast("int").alias("order_count"))


def approx_daily_unique_visitors(web: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct IPs per UTC day by HyperLogLog++ (``rsd`` relative standard
    deviation), with exact request counts."""
    return web.groupBy(utc_date("event_time").alias("day")).agg(
        F.count("*").alias("requests"), F.approx_count_distinct("ip", rsd).alias("approx_visitors")
    ).where(F.col("day").isNotNull())


def approx_order_amount_quartiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartile edges of active amounts from a mergeable quantile sketch."""
    o = orders.where((F.col("is_cancelled") == F.lit(False)) & F.col("total_amount").isNotNull())
    q = o.agg(F.percentile_approx("total_amount", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select(F.inline(F.arrays_zip(F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)).alias("p"), F.col("_q").alias("amount"))))


def complement_quantity_pairs(lines: DataFrame, target: int = 6) -> DataFrame:
    """Per order, the first line j with an earlier partner i where the two
    quantities add up to ``target``, taking the latest such i."""
    l = lines.where(F.col("order_id").isNotNull() & F.col("quantity").isNotNull()).select("order_id", "item_id", "quantity")
    l = l.withColumn("pos", F.row_number().over(Window.partitionBy("order_id").orderBy("item_id")) - 1)
    # Two quantities that add up share their smaller one; each looks back for the other.
    other = F.lit(target) - F.col("quantity")
    l = l.withColumn("smaller", F.least("quantity", other))
    earlier = Window.partitionBy("order_id", "smaller").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    line = F.struct("pos", "item_id")
    last_small = F.max(F.when(F.col("quantity") == F.col("smaller"), line)).over(earlier)
    last_large = F.max(F.when(other == F.col("smaller"), line)).over(earlier)
    matched = l.withColumn("partner", F.when(F.col("quantity") == F.col("smaller"), last_large).otherwise(last_small))
    first = matched.where(F.col("partner").isNotNull()).groupBy("order_id").agg(F.min(F.struct("pos", "item_id", "partner")).alias("j"))
    return first.select(
        "order_id", F.col("j.partner.item_id").alias("first_item_id"), F.col("j.item_id").alias("second_item_id"),
        F.col("j.partner.pos").alias("first_pos"), F.col("j.pos").alias("second_pos"),
    )


# -- jobs -------------------------------------------------------------------


def buyers_and_cancellers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return buyers_and_cancellers(Silver(spark, source_dir).order_amounts())


def buyers_never_cancelled_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return buyers_never_cancelled(Silver(spark, source_dir).order_amounts())


def one_sided_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return one_sided_customers(Silver(spark, source_dir).order_amounts())


def order_customer_mismatches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return order_customer_mismatches(s.order_amounts(), s.customers())


def top_orders_per_state_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return top_orders_per_state_month(s.order_amounts(), s.customers())


def orders_global_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_global_rank(Silver(spark, source_dir).order_amounts())


def first_spend_crossing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_spend_crossing(Silver(spark, source_dir).order_amounts())


def steps_to_next_greater_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps_to_next_greater_order(Silver(spark, source_dir).order_amounts())


def first_seen_requests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_seen_requests(Silver(spark, source_dir).web_logs())


def first_unique_product_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return first_unique_product(s.lines(), s.order_amounts())


def nth_highest_order_amount_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return nth_highest_order_amount(Silver(spark, source_dir).order_amounts())


def first_n_valid_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_n_valid_orders(Silver(spark, source_dir).order_amounts())


def assign_export_chunks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return assign_export_chunks(Silver(spark, source_dir).lines())


def orders_page_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_page(Silver(spark, source_dir).order_amounts())


def product_word_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_word_counts(Silver(spark, source_dir).products())


def order_value_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_value_histogram(Silver(spark, source_dir).order_amounts())


def customer_order_sequences_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_order_sequences(Silver(spark, source_dir).order_amounts())


def approx_daily_unique_visitors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_daily_unique_visitors(Silver(spark, source_dir).web_logs())


def approx_order_amount_quartiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_order_amount_quartiles(Silver(spark, source_dir).order_amounts())


def complement_quantity_pairs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return complement_quantity_pairs(Silver(spark, source_dir).lines())


# -- reference SQL (DuckDB dialect) over the landed tables ------------------

from tillroll.plans.gold import FIRST_SEEN_REQUESTS_SQL, _with_silver

_SIDES = """
SELECT customer_id, coalesce(bool_or(NOT is_cancelled), false) AS b, coalesce(bool_or(is_cancelled), false) AS c
FROM silver_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

BUYERS_AND_CANCELLERS_SQL = _with_silver(f"SELECT customer_id FROM ({_SIDES}) WHERE b AND c")
BUYERS_NEVER_CANCELLED_SQL = _with_silver(f"SELECT customer_id FROM ({_SIDES}) WHERE b AND NOT c")
ONE_SIDED_CUSTOMERS_SQL = _with_silver(
    f"SELECT customer_id, CASE WHEN b THEN 'buyer_only' ELSE 'canceller_only' END AS side FROM ({_SIDES}) WHERE b <> c"
)

NTH_HIGHEST_ORDER_AMOUNT_SQL = _with_silver("""
SELECT CAST(2 AS INTEGER) AS n,
       (SELECT total_amount FROM (SELECT DISTINCT total_amount FROM silver_orders WHERE total_amount IS NOT NULL)
        ORDER BY total_amount DESC LIMIT 1 OFFSET 1) AS amount
""")

ORDERS_GLOBAL_RANK_SQL = _with_silver("""
SELECT order_id, total_amount,
       CAST(row_number() OVER (ORDER BY total_amount DESC, order_id) AS BIGINT) AS position,
       CAST(rank() OVER (ORDER BY total_amount DESC) AS BIGINT) AS amount_rank,
       CAST(ntile(10) OVER (ORDER BY total_amount DESC, order_id) AS INTEGER) AS decile
FROM silver_orders WHERE total_amount IS NOT NULL
""")

ORDER_VALUE_HISTOGRAM_SQL = _with_silver("""
SELECT CAST(floor(total_amount / 50.0) * 50.0 AS DOUBLE) AS bucket_start, COUNT(*) AS orders,
       CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(28,10))), 2) AS DOUBLE) AS revenue
FROM silver_orders WHERE NOT is_cancelled AND total_amount IS NOT NULL GROUP BY 1
""")

FIRST_SPEND_CROSSING_SQL = _with_silver("""
SELECT customer_id, order_id, order_date, CAST(run AS DOUBLE) AS running_total, CAST(pos AS INTEGER) AS orders_needed
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY pos) AS k
  FROM (
    SELECT customer_id, order_id, order_date,
           coalesce(SUM(CAST(total_amount AS DECIMAL(28,10))) OVER w, 0) AS run, row_number() OVER w AS pos
    FROM silver_orders WHERE NOT is_cancelled AND customer_id IS NOT NULL AND order_date IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  ) WHERE run > 1000
) WHERE k = 1
""")

STEPS_TO_NEXT_GREATER_SQL = _with_silver("""
WITH s AS (
  SELECT customer_id, order_id, total_amount,
         row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS pos
  FROM silver_orders
  WHERE NOT is_cancelled AND customer_id IS NOT NULL AND order_date IS NOT NULL AND total_amount IS NOT NULL
)
SELECT a.customer_id, a.order_id, a.total_amount,
       CAST(coalesce((SELECT MIN(b.pos) FROM s b WHERE b.customer_id = a.customer_id AND b.pos > a.pos
                      AND b.total_amount > a.total_amount) - a.pos, 0) AS INTEGER) AS steps
FROM s a
""")

FIRST_N_VALID_ORDERS_SQL = _with_silver("""
SELECT CAST(nvalid AS INTEGER) AS position, order_id, order_date, total_amount, CAST(ninvalid AS BIGINT) AS skipped_before
FROM (
  SELECT *, SUM(CASE WHEN v THEN 1 ELSE 0 END) OVER w AS nvalid, SUM(CASE WHEN v THEN 0 ELSE 1 END) OVER w AS ninvalid
  FROM (SELECT order_id, order_date, total_amount,
               customer_id IS NOT NULL AND coalesce(total_amount > 0, false) AS v
        FROM silver_orders WHERE order_date IS NOT NULL)
  WINDOW w AS (ORDER BY order_date, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) WHERE v AND nvalid <= 100
""")

ORDERS_PAGE_SQL = _with_silver("""
SELECT order_id, total_amount, order_date FROM silver_orders
ORDER BY total_amount DESC NULLS LAST, order_id LIMIT 50 OFFSET 100
""")

CUSTOMER_ORDER_SEQUENCES_SQL = _with_silver("""
SELECT customer_id, list(order_id ORDER BY order_date NULLS LAST, order_id) AS order_ids, CAST(COUNT(*) AS INTEGER) AS order_count
FROM silver_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
""")

FIRST_UNIQUE_PRODUCT_SQL = _with_silver("""
WITH l AS (
  SELECT o.customer_id, i.product_id, o.order_date, o.order_id, i.item_id,
         COUNT(*) OVER (PARTITION BY o.customer_id, i.product_id) AS n
  FROM silver_lines i JOIN silver_orders o USING (order_id)
  WHERE o.customer_id IS NOT NULL AND o.order_date IS NOT NULL
)
SELECT c.customer_id, u.product_id, u.order_date AS first_date
FROM (SELECT DISTINCT customer_id FROM l) c
LEFT JOIN (
  SELECT customer_id, product_id, order_date,
         row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id, item_id) AS k
  FROM l WHERE n = 1
) u ON u.customer_id = c.customer_id AND u.k = 1
""")

COMPLEMENT_QUANTITY_PAIRS_SQL = _with_silver("""
WITH p AS (
  SELECT order_id, item_id, quantity, row_number() OVER (PARTITION BY order_id ORDER BY item_id) - 1 AS pos
  FROM silver_lines WHERE order_id IS NOT NULL AND quantity IS NOT NULL
), pairs AS (
  SELECT b.order_id, a.item_id AS first_item_id, b.item_id AS second_item_id, a.pos AS i, b.pos AS j
  FROM p a JOIN p b ON a.order_id = b.order_id AND a.pos < b.pos AND a.quantity + b.quantity = 6
)
SELECT order_id, first_item_id, second_item_id, CAST(i AS INTEGER) AS first_pos, CAST(j AS INTEGER) AS second_pos
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY j, i DESC) AS k FROM pairs) WHERE k = 1
""")

TOP_ORDERS_PER_STATE_MONTH_SQL = _with_silver("""
SELECT state, year_month, order_id, customer_id, total_amount, amount_rank FROM (
  SELECT c.state, strftime(o.order_date, '%Y-%m') AS year_month, o.order_id, o.customer_id, o.total_amount,
         CAST(dense_rank() OVER (PARTITION BY c.state, strftime(o.order_date, '%Y-%m') ORDER BY o.total_amount DESC) AS INTEGER) AS amount_rank
  FROM silver_orders o JOIN silver_customers c USING (customer_id)
  WHERE NOT o.is_cancelled AND o.order_date IS NOT NULL AND o.total_amount IS NOT NULL
) WHERE amount_rank <= 2
""")

ORDER_CUSTOMER_MISMATCHES_SQL = _with_silver("""
SELECT order_id, customer_id, 'order without customer' AS reason FROM silver_orders
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM silver_customers)
UNION ALL
SELECT CAST(NULL AS VARCHAR) AS order_id, customer_id, 'customer without orders' AS reason FROM silver_customers
WHERE customer_id NOT IN (SELECT customer_id FROM silver_orders WHERE customer_id IS NOT NULL)
""")

REFERENCE_SQL = {
    "buyers_and_cancellers": BUYERS_AND_CANCELLERS_SQL,
    "buyers_never_cancelled": BUYERS_NEVER_CANCELLED_SQL,
    "one_sided_customers": ONE_SIDED_CUSTOMERS_SQL,
    "nth_highest_order_amount": NTH_HIGHEST_ORDER_AMOUNT_SQL,
    "orders_global_rank": ORDERS_GLOBAL_RANK_SQL,
    "order_value_histogram": ORDER_VALUE_HISTOGRAM_SQL,
    "first_spend_crossing": FIRST_SPEND_CROSSING_SQL,
    "steps_to_next_greater": STEPS_TO_NEXT_GREATER_SQL,
    "first_n_valid_orders": FIRST_N_VALID_ORDERS_SQL,
    "orders_page": ORDERS_PAGE_SQL,
    "customer_order_sequences": CUSTOMER_ORDER_SEQUENCES_SQL,
    "first_unique_product": FIRST_UNIQUE_PRODUCT_SQL,
    "complement_quantity_pairs": COMPLEMENT_QUANTITY_PAIRS_SQL,
    "top_orders_per_state_month": TOP_ORDERS_PER_STATE_MONTH_SQL,
    "order_customer_mismatches": ORDER_CUSTOMER_MISMATCHES_SQL,
    "first_seen_requests": FIRST_SEEN_REQUESTS_SQL,
}

PRODUCT_WORD_COUNTS_SQL = _with_silver(r"""
SELECT word, COUNT(*) AS occurrences, COUNT(DISTINCT product_id) AS products
FROM (SELECT product_id, unnest(list_filter(string_split_regex(lower(product_name), '[\s\x{00A0}]+'), lambda x: x <> '')) AS word
      FROM silver_products WHERE product_name IS NOT NULL)
GROUP BY word
""")

REFERENCE_SQL["product_word_counts"] = PRODUCT_WORD_COUNTS_SQL

ASSIGN_EXPORT_CHUNKS_SQL = _with_silver("""
SELECT item_id, row_number() OVER (ORDER BY item_id) AS row_num, (row_number() OVER (ORDER BY item_id) - 1) // 10000 AS chunk
FROM silver_lines
""")

REFERENCE_SQL["assign_export_chunks"] = ASSIGN_EXPORT_CHUNKS_SQL
