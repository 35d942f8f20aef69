"""Gold marts over the silver tables.

"Active" orders are those with ``is_cancelled = false``. Money is summed as
exact decimals and rounded half-up (2 decimals; percentages 1). Rankings
over customers or orders use the range-partitioned ``ordered_scan``; windows
appear only over small aggregates such as months or catalogue categories,
whose size does not grow with the order volume.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import (
    exact,
    lower_trim,
    utc_date,
    half_up_ratio,
    is_valid_email,
    money,
    month_start,
    pct,
    week_start,
    whole_months_between,
    year_month,
)
from tillroll.operators.ordered import null_safe_join, ordered_scan, tie_rank, tile, with_group_size
from tillroll.plans.silver import DEFAULT_AS_OF, Silver, loaded_at
from tillroll.sources.catalog import stored
from tillroll.sources.tables import Sources


def _revenue(col: str = "total_amount") -> Column:
    return F.sum(exact(col))


def _sales(orders: DataFrame, key: Column, name: str) -> DataFrame:
    agg = orders.groupBy(key.alias(name)).agg(_revenue().alias("_rev"), F.count("*").alias("order_count"))
    return agg.select(
        name,
        money("_rev").alias("revenue"),
        "order_count",
        half_up_ratio(F.round("_rev", 2), "order_count").alias("avg_order_value"),
    )


def daily_sales(orders: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Active orders per order date: revenue, order count, distinct customers and
    average order value."""
    active = orders.where(F.col("is_cancelled") == F.lit(False))
    agg = active.groupBy("order_date").agg(
        _revenue().alias("_rev"), F.count("*").alias("order_count"), F.count_distinct("customer_id").alias("unique_customers")
    )
    return agg.select(
        "order_date",
        money("_rev").alias("total_revenue"),
        "order_count",
        "unique_customers",
        half_up_ratio(F.round("_rev", 2), "order_count").alias("avg_order_value"),
        loaded_at(run_at).alias("_gold_loaded_at"),
    )


def weekly_sales(orders: DataFrame) -> DataFrame:
    """Active orders per calendar week (starting Monday): revenue, count and average order value."""
    active = orders.where((F.col("is_cancelled") == F.lit(False)) & F.col("order_date").isNotNull())
    return _sales(active, week_start("order_date"), "week_start")


def monthly_sales(orders: DataFrame) -> DataFrame:
    """All orders, cancelled included, per calendar month: revenue, count and
    average order value."""
    return _sales(orders.where(F.col("order_date").isNotNull()), month_start("order_date"), "month_start")


def daily_orders(orders: DataFrame) -> DataFrame:
    """All orders per order date: count, revenue, mean amount and how many were cancelled."""
    agg = orders.groupBy("order_date").agg(
        F.count("*").alias("order_count"),
        _revenue().alias("_rev"),
        F.avg(exact("total_amount")).alias("_avg"),
        F.count_if(F.col("is_cancelled")).alias("cancelled_count"),
    )
    return agg.select(
        "order_date",
        "order_count",
        money("_rev").alias("revenue"),
        money("_avg").alias("avg_order_value"),
        "cancelled_count",
    )


def _active_dated(orders: DataFrame) -> DataFrame:
    return orders.where((F.col("is_cancelled") == F.lit(False)) & F.col("order_date").isNotNull())


def monthly_sales_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Active revenue and order count per month and customer state; orders of
    unknown customers fall under a NULL state."""
    o = _active_dated(orders)
    joined = o.join(customers.select("customer_id", "state"), "customer_id", "left")
    agg = joined.groupBy(year_month("order_date").alias("year_month"), "state").agg(
        _revenue().alias("_rev"), F.count("*").alias("order_count")
    )
    return agg.select("year_month", "state", money("_rev").alias("revenue"), "order_count")


def rfm_measures(orders: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per customer with active orders: days since the last order, distinct
    orders and total spend."""
    o = _active_dated(orders).where(F.col("customer_id").isNotNull())
    return o.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"),
        money(_revenue()).alias("monetary"),
    )


def rfm_scores(orders: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary quartile tiles for every customer with
    active orders.

    Each tile is a global ``ntile(4)`` over (measure, customer_id). The three
    measures are stacked as (customer, measure name, value) rows and ranked
    by one ``ordered_scan`` grouped by measure name: one range sort for all
    three orderings, then one aggregate per customer puts the tiles back
    together. A NULL measure (no amounts at all) sorts first, so it takes the
    lowest tile.
    """
    m = rfm_measures(orders, as_of)
    names = ("recency_days", "frequency", "monetary")
    stacked = m.select(
        "customer_id",
        F.inline(F.array(*[F.struct(F.lit(n).alias("_m"), F.col(n).cast("double").alias("_v")) for n in names])),
    )
    scan = ordered_scan(stacked, ["_m"], [F.col("_v").asc_nulls_first(), F.col("customer_id").asc()])
    tiled = with_group_size(scan, ["_m"]).withColumn("_t", tile(F.col("_pos"), F.col("_n"), 4))
    per = tiled.groupBy("customer_id").agg(
        *[F.max(F.when(F.col("_m") == n, F.col("_t"))).alias(f"_t_{n}") for n in names],
        *[F.max(F.when(F.col("_m") == n, F.col("_v"))).alias(f"_v_{n}") for n in names],
    )
    r = (F.lit(5) - F.col("_t_recency_days")).cast("int")
    f, mo = F.col("_t_frequency").cast("int"), F.col("_t_monetary").cast("int")
    return per.select(
        "customer_id",
        F.col("_v_recency_days").cast("int").alias("recency_days"),
        F.col("_v_frequency").cast("long").alias("frequency"),
        F.col("_v_monetary").alias("monetary"),
        r.alias("r_score"),
        f.alias("f_score"),
        mo.alias("m_score"),
        (r + f + mo).cast("int").alias("rfm_score"),
    )


def segment_by_scores(scores: DataFrame) -> Column:
    """The RFM segment of a scored customer: the first rule that matches, from
    Champion down to Lost."""
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return (
        F.when((r >= 4) & (f >= 3) & (m >= 3), "Champion")
        .when((f >= 3) & (m >= 3), "Loyal")
        .when((r <= 2) & (f >= 2), "At Risk")
        .otherwise("Lost")
    )


def rfm_segments(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Scored customers with their segment and their name, city and state."""
    seg = scores.withColumn("segment", segment_by_scores(scores))
    return seg.join(customers.select("customer_id", "full_name", "city", "state"), "customer_id", "left")


def rfm_segments_by_total(scores: DataFrame) -> DataFrame:
    """Scored customers segmented by their total RFM score alone."""
    s = F.col("rfm_score")
    segment = F.when(s >= 10, "Champion").when(s >= 7, "Loyal").when(s >= 4, "At Risk").otherwise("Lost")
    return scores.select("customer_id", "rfm_score", segment.alias("segment"))


def recency_quantile_score(scores: DataFrame) -> DataFrame:
    """Recency scored by quantile value edges, so equal recencies share a score.

    The edges are exact interpolated percentiles; ``percentile`` keeps one
    count per distinct value, and recency has one value per day.
    """
    edges = scores.agg(F.percentile("recency_days", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_e"))
    d = F.col("recency_days")
    e = F.col("_e")
    bucket = F.when(d <= e[0], 1).when(d <= e[1], 2).when(d <= e[2], 3).otherwise(4)
    return scores.crossJoin(F.broadcast(edges)).select("customer_id", "recency_days", (5 - bucket).cast("int").alias("r_quantile_score"))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Per segment: customers, mean spend and mean recency."""
    agg = segments.groupBy("segment").agg(
        F.count("*").alias("customers"), F.avg(exact("monetary")).alias("_spend"), F.avg(F.col("recency_days").cast("decimal(20,0)")).alias("_rec")
    )
    return agg.select("segment", "customers", money("_spend").alias("avg_spend"), money("_rec", 1).alias("avg_recency_days"))


def _active_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    active = orders.where(F.col("is_cancelled") == F.lit(False)).select("order_id", "order_date")
    return lines.join(active, "order_id")


def product_revenue(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product over lines of active orders. The hot product is combined in
    partial aggregates; only ``count_distinct(order_id)`` expands it, by
    (product, order) pairs."""
    l = _active_lines(lines, orders)
    agg = l.groupBy("product_id").agg(
        _revenue("line_total").alias("_rev"),
        F.sum("quantity").alias("units_sold"),
        F.count_distinct("order_id").alias("order_count"),
        F.avg(exact("line_total")).alias("_avg"),
    )
    return agg.select("product_id", money("_rev").alias("total_revenue"), "units_sold", "order_count", money("_avg").alias("avg_line_value"))


def product_revenue_monthly(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Active revenue and units per product and month, with each product's cumulative revenue."""
    l = _active_lines(lines, orders).where(F.col("order_date").isNotNull())
    agg = l.groupBy("product_id", year_month("order_date").alias("year_month")).agg(
        _revenue("line_total").alias("_rev"), F.sum("quantity").alias("units")
    )
    # One row per product and month: a product's window holds at most one
    # row per calendar month.
    w = Window.partitionBy("product_id").orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return agg.select(
        "product_id",
        "year_month",
        money("_rev").alias("revenue"),
        "units",
        money(F.sum(F.round("_rev", 2)).over(w)).alias("cumulative_revenue"),
    )


def top_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Known customers ranked by active revenue (ties share a rank), with order
    count and average order value."""
    o = orders.where(F.col("is_cancelled") == F.lit(False))
    agg = o.groupBy("customer_id").agg(_revenue().alias("_rev"), F.count_distinct("order_id").alias("order_count"))
    known = agg.join(customers.select("customer_id", "full_name", "city", "state"), "customer_id")
    known = known.withColumn("total_revenue", money("_rev")).withColumn(
        "avg_order_value", half_up_ratio(F.round("_rev", 2), "order_count")
    ).drop("_rev")
    scan = ordered_scan(known, [], [F.col("total_revenue").desc_nulls_last(), F.col("customer_id")])
    ranked = tie_rank(scan, [], ["total_revenue"], rank_col="revenue_rank")
    return ranked.select(
        "customer_id", "full_name", "city", "state", "total_revenue", "order_count", "avg_order_value",
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
    )


def mom_growth(orders: DataFrame) -> DataFrame:
    """Active revenue per month against the previous month that has sales: growth
    percent and a growth / decline / flat label."""
    o = _active_dated(orders)
    monthly = o.groupBy(year_month("order_date").alias("year_month")).agg(F.round(_revenue(), 2).alias("_rev"))
    # One row per calendar month.
    w = Window.orderBy("year_month")
    prev = F.lag("_rev").over(w)
    with_prev = monthly.select("year_month", "_rev", prev.alias("_prev"))
    g = with_prev.withColumn("_g", pct(F.col("_rev") - F.col("_prev"), "_prev"))
    return g.select(
        "year_month",
        money("_rev").alias("revenue"),
        money("_prev").alias("prev_revenue"),
        F.col("_g").alias("growth_pct"),
        F.when(F.col("_g") > 0, "growth").when(F.col("_g") < 0, "decline").when(F.col("_g") == 0, "flat").alias("trend"),
    )


def never_ordered_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Catalogue products that appear on no order line."""
    return products.join(lines.select("product_id").distinct(), "product_id", "left_anti").select(
        "product_id", "product_name", "category", "unit_price"
    )


def _lines_with_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    # The catalogue is a reference table whose size does not grow with sales.
    return lines.join(products.select("product_id", "product_name", "category"), "product_id")


def category_revenue(lines: DataFrame, products: DataFrame, top: int | None = None) -> DataFrame:
    """Per category over all lines: orders, units, revenue, mean line, share of
    total revenue and rank; ``top`` keeps the best ranks."""
    l = _lines_with_products(lines, products)
    agg = l.groupBy("category").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").alias("units"),
        F.round(_revenue("line_total"), 2).alias("_rev"),
        F.avg(exact("line_total")).alias("_avg"),
    )
    # One row per catalogue category.
    all_rows = Window.partitionBy(F.lit(1))
    out = agg.select(
        "category",
        "order_count",
        "units",
        money("_rev").alias("revenue"),
        money("_avg").alias("avg_line_value"),
        pct("_rev", F.sum("_rev").over(all_rows)).alias("revenue_share_pct"),
        F.rank().over(Window.orderBy(F.desc_nulls_last("_rev"))).cast("int").alias("revenue_rank"),
    )
    return out if top is None else out.where(F.col("revenue_rank") <= top)


def top_products(lines: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Products grouped by name and category, ranked by revenue; the best ``n`` ranks, ties kept."""
    l = _lines_with_products(lines, products)
    agg = l.groupBy("product_name", "category").agg(F.round(_revenue("line_total"), 2).alias("_rev"), F.sum("quantity").alias("units"))
    ranked = agg.select(
        "product_name", "category", money("_rev").alias("revenue"), "units",
        F.rank().over(Window.orderBy(F.desc_nulls_last("_rev"))).cast("int").alias("revenue_rank"),
    )
    return ranked.where(F.col("revenue_rank") <= n)


def top_product_per_category(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The product or products with the highest revenue in each category."""
    l = _lines_with_products(lines, products)
    per = l.groupBy("category", "product_id", "product_name").agg(F.round(_revenue("line_total"), 2).alias("_rev"))
    best = per.groupBy("category").agg(F.max("_rev").alias("_best"))
    top = null_safe_join(per, best, ["category"]).where(F.col("_rev") == F.col("_best"))
    return top.select("category", "product_id", "product_name", money("_rev").alias("revenue"))


def acquisition_cohort(customers: DataFrame) -> DataFrame:
    """New and cumulative customers per signup month."""
    c = customers.where(F.col("signup_date").isNotNull())
    agg = c.groupBy(year_month("signup_date").alias("signup_month")).agg(F.count("*").alias("new_customers"))
    # One row per calendar month.
    w = Window.orderBy("signup_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return agg.select("signup_month", "new_customers", F.sum("new_customers").over(w).alias("cumulative_customers"))


def first_order_cohort(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each customer's signup month, first active order and the whole months between them."""
    first = _active_dated(orders).groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    c = customers.select("customer_id", "signup_date").join(first, "customer_id", "left")
    return c.select(
        "customer_id",
        month_start("signup_date").alias("signup_month"),
        "first_order_date",
        month_start("first_order_date").alias("first_order_month"),
        whole_months_between(F.col("signup_date"), F.col("first_order_date")).alias("months_to_first_order"),
    )


def customer_lifetime(orders: DataFrame) -> DataFrame:
    """Per customer: first and last order, tenure in days and in months, order
    count and lifetime value."""
    o = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    agg = o.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count("*").alias("order_count"),
        _revenue().alias("_ltv"),
    )
    return agg.select(
        "customer_id",
        "first_order",
        "last_order",
        F.datediff("last_order", "first_order").alias("tenure_days"),
        F.round(F.months_between("last_order", "first_order"), 2).alias("tenure_months"),
        "order_count",
        money("_ltv").alias("lifetime_value"),
    )


def new_customers(orders: DataFrame, as_of: date = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Customers whose first order falls in the ``days`` before ``as_of``, with
    days since that order."""
    o = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    first = o.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    lo = F.date_sub(F.lit(as_of), days)
    return first.where(F.col("first_order_date").between(lo, F.lit(as_of))).select(
        "customer_id", "first_order_date", F.datediff(F.lit(as_of), "first_order_date").alias("days_since_first_order")
    )


def revenue_kpis(orders: DataFrame) -> DataFrame:
    """One row: orders, cancellations and their rate, active revenue and mean,
    distinct customers and the date range."""
    active = F.col("is_cancelled") == F.lit(False)
    k = orders.agg(
        F.count("*").alias("total_orders"),
        F.count_if(F.col("is_cancelled")).alias("cancelled_orders"),
        F.sum(F.when(active, exact("total_amount"))).alias("_rev"),
        F.avg(F.when(active, exact("total_amount"))).alias("_avg"),
        F.count_distinct("customer_id").alias("distinct_customers"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return k.select(
        "total_orders",
        "cancelled_orders",
        pct("cancelled_orders", "total_orders").alias("cancellation_rate_pct"),
        money("_rev").alias("active_revenue"),
        money("_avg").alias("avg_active_order"),
        "distinct_customers",
        "first_order_date",
        "last_order_date",
    )


def inventory_health(inventory: DataFrame) -> DataFrame:
    """One row: stock rows, low and out-of-stock counts, low-stock share, mean
    stock and mean age in days."""
    k = inventory.agg(
        F.count("*").alias("stock_rows"),
        F.count_if(F.col("is_low_stock")).alias("low_stock"),
        F.count_if(F.col("stock_qty") == 0).alias("out_of_stock"),
        F.avg(F.col("stock_qty").cast("decimal(20,0)")).alias("_stock"),
        F.avg(F.col("days_since_update").cast("decimal(20,0)")).alias("_age"),
    )
    return k.select(
        "stock_rows", "low_stock", "out_of_stock", pct("low_stock", "stock_rows").alias("low_stock_pct"),
        money("_stock", 1).alias("avg_stock"), money("_age", 1).alias("avg_days_since_update"),
    )


def low_stock_report(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Low-stock rows with product names and the shortfall, lowest stock first."""
    low = inventory.where(F.col("is_low_stock"))
    j = low.join(products.select("product_id", "product_name", "category"), "product_id", "left")
    return j.select(
        "product_id", "warehouse_id", "product_name", "category", "stock_qty", "reorder_level",
        (F.col("reorder_level") - F.col("stock_qty")).alias("shortfall"),
    ).orderBy(F.asc_nulls_first("stock_qty"), "product_id", "warehouse_id")


def traffic_summary(web: DataFrame) -> DataFrame:
    """One row: requests, distinct IPs, counts of the key statuses, errors and error rate."""
    s = F.col("status_code")
    k = web.agg(
        F.count("*").alias("total_requests"),
        F.count_distinct("ip").alias("distinct_ips"),
        F.count_if(s == 200).alias("ok_200"),
        F.count_if(s == 403).alias("forbidden_403"),
        F.count_if(s == 404).alias("not_found_404"),
        F.count_if(s == 500).alias("server_error_500"),
        F.count_if(s >= 400).alias("errors"),
    )
    return k.select("*", pct("errors", "total_requests").alias("error_rate_pct"))


def endpoint_stats(web: DataFrame, top: int | None = None) -> DataFrame:
    """Per endpoint: hits, status counts, both error measures, error rate and
    mean response size; ``top`` keeps the busiest."""
    s = F.col("status_code")
    agg = web.groupBy("endpoint").agg(
        F.count("*").alias("hits"),
        F.count_if(s == 200).alias("ok_hits"),
        F.count_if(s == 404).alias("not_found_hits"),
        F.count_if(s == 500).alias("server_error_hits"),
        F.count_if(~s.isin(200, 301, 302)).alias("error_hits"),
        F.count_if(s >= 400).alias("error_count"),
        F.avg(exact("response_size")).alias("_avg"),
    )
    out = agg.select(
        "endpoint", "hits", "ok_hits", "not_found_hits", "server_error_hits", "error_hits", "error_count",
        pct("error_count", "hits").alias("error_rate_pct"), money("_avg").alias("avg_bytes"),
    )
    if top is None:
        return out
    # Keep the endpoints whose hit count is among the top ``top`` counts (ties
    # at the cut kept): the cut is the ``top``-th largest count.
    cut = out.select("hits").orderBy(F.desc("hits")).limit(top).agg(F.min("hits").alias("_cut"))
    return out.crossJoin(F.broadcast(cut)).where(F.col("hits") >= F.col("_cut")).drop("_cut")


def order_summary(orders: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order with its customer's name, city and state and its number of lines."""
    counts = lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count("*").alias("item_count"))
    o = orders.join(customers.select("customer_id", F.col("full_name").alias("customer_name"), "city", "state"), "customer_id", "left")
    o = o.join(counts, "order_id", "left")
    return o.select(
        "order_id", "customer_id", "order_date", "status", "total_amount", "customer_name", "city", "state",
        F.coalesce("item_count", F.lit(0)).alias("item_count"),
    )


def product_stock(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every product with each of its stock rows; products without stock keep one row."""
    j = products.join(inventory.select("product_id", "warehouse_id", "stock_qty", "reorder_level", "is_low_stock"), "product_id", "left")
    return j.select("product_id", "product_name", "category", "unit_price", "warehouse_id", "stock_qty", "reorder_level", "is_low_stock")


def item_deltas(lines: DataFrame) -> DataFrame:
    """Dense rank, previous line total and the difference within each order,
    ordered by line_total descending then item_id. Lines without an order id
    form one large group and get skew-safe positions instead of windows."""
    base = lines.select("item_id", "order_id", "line_total")
    order, falling = Window.partitionBy("order_id"), F.col("line_total").desc_nulls_last()
    known = base.where(F.col("order_id").isNotNull()).select(
        "*",
        F.dense_rank().over(order.orderBy(falling)).alias("dense_rank_in_order"),
        F.lag("line_total").over(order.orderBy(falling, "item_id")).alias("prev_item_total"),
    )
    loose = base.where(F.col("order_id").isNull())
    scan = ordered_scan(loose, [], [falling, F.col("item_id")])
    dense = ordered_scan(loose.select("line_total").distinct(), [], [falling], pos_col="dense_rank_in_order")
    prev = scan.select((F.col("_pos") + 1).alias("_pos"), F.col("line_total").alias("prev_item_total"))
    ranked = null_safe_join(scan, dense, ["line_total"])
    j = known.unionByName(null_safe_join(ranked, prev, ["_pos"], "left").drop("_pos"))
    return j.select(
        "item_id",
        "order_id",
        "line_total",
        F.col("dense_rank_in_order").cast("int").alias("dense_rank_in_order"),
        "prev_item_total",
        money(exact("line_total") - exact("prev_item_total")).alias("diff_from_prev"),
    )


def flag_categories(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Categories with few orders, many cancellations or a below-average mean
    line, with the flags listed."""
    l = lines.join(orders.select("order_id", "is_cancelled"), "order_id").join(
        products.select("product_id", "category"), "product_id"
    )
    per = l.groupBy("category").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(F.col("is_cancelled"), F.col("order_id"))).alias("cancelled"),
        F.avg(exact("line_total")).alias("_avg"),
        F.sum((exact("line_total") * 100).cast("decimal(18,0)")).cast("decimal(19,0)").alias("_cents"),
        F.count("line_total").cast("decimal(18,0)").alias("_n"),
    )
    # The mean over all lines comes from the sums of the few categories.
    everything = Window.partitionBy()
    j = per.withColumns({
        "_all_cents": F.sum("_cents").over(everything).cast("decimal(19,0)"),
        "_all_n": F.sum("_n").over(everything).cast("decimal(18,0)"),
    }).where(F.col("category").isNotNull())
    flags = F.array_compact(
        F.array(
            F.when(F.col("orders") < 3, F.lit("few orders")),
            F.when(F.col("cancelled") > 1, F.lit("high cancels")),
            F.when(F.col("_cents") * F.col("_all_n") < F.col("_all_cents") * F.col("_n"), F.lit("low avg")),
        )
    )
    return j.withColumn("_flags", flags).where(F.size("_flags") > 0).select(
        "category", "orders", "cancelled", money("_avg").alias("avg_line"), F.array_join("_flags", ", ").alias("flags")
    )


def email_domain_counts(customers: DataFrame) -> DataFrame:
    """Customers per e-mail domain of well-formed addresses, plus always one row
    for invalid or missing ones."""
    valid = is_valid_email(F.col("email"))
    tagged = customers.select(
        F.when(valid, F.substring_index("email", "@", -1)).alias("domain"), (~valid).alias("is_invalid"), F.lit(1).alias("n")
    )
    none_yet = customers.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("domain"), F.lit(True).alias("is_invalid"), F.lit(0).alias("n")
    )
    return tagged.unionByName(none_yet).groupBy("domain", "is_invalid").agg(F.sum("n").alias("customers")).select(
        "domain", "customers", "is_invalid"
    )


def amount_outliers(orders: DataFrame, k: float = 3.0) -> DataFrame:
    """Active orders above mean + ``k`` sample standard deviations of the active amounts."""
    active = orders.where(F.col("is_cancelled") == F.lit(False))
    stats = active.agg(F.avg("total_amount").alias("_mean"), F.stddev_samp("total_amount").alias("_sd"))
    t = stats.select((F.col("_mean") + F.lit(k) * F.col("_sd")).alias("threshold"))
    return active.crossJoin(F.broadcast(t)).where(F.col("total_amount") > F.col("threshold")).select(
        "order_id", "customer_id", "total_amount", "threshold"
    )


def customer_order_totals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Order count and revenue per customer, zero for customers without orders."""
    agg = orders.groupBy("customer_id").agg(F.count("*").alias("_n"), _revenue().alias("_rev"))
    j = customers.select("customer_id", "full_name").join(agg, "customer_id", "left")
    return j.select(
        "customer_id", "full_name", F.coalesce("_n", F.lit(0)).alias("order_count"),
        F.coalesce(money("_rev"), F.lit(0.0)).alias("revenue"),
    )


def customer_order_gaps(orders: DataFrame) -> DataFrame:
    """Per active order: the customer's previous active order date (by date,
    then order id), the gap in days, and the customer's mean gap.

    Previous orders come from skew-safe positions and a join on (customer,
    position - 1). The mean of consecutive gaps telescopes to (last - first)
    / (orders - 1), so it is a plain aggregate.
    """
    o = _active_dated(orders).where(F.col("customer_id").isNotNull()).select("customer_id", "order_id", "order_date")
    scan = ordered_scan(o, ["customer_id"], [F.col("order_date"), F.col("order_id")])
    prev = scan.select("customer_id", (F.col("_pos") + 1).alias("_pos"), F.col("order_date").alias("prev_order_date"))
    span = o.groupBy("customer_id").agg(
        F.datediff(F.max("order_date"), F.min("order_date")).alias("_span"), F.count("*").alias("_n")
    )
    mean_gap = F.when(F.col("_n") > 1, half_up_ratio(F.col("_span"), F.col("_n") - 1, 1))
    return (
        scan.join(prev, ["customer_id", "_pos"], "left")
        .join(span, "customer_id")
        .select(
            "customer_id", "order_id", "order_date", "prev_order_date",
            F.datediff("order_date", "prev_order_date").alias("gap_days"), mean_gap.alias("mean_gap_days"),
        )
    )


def monthly_category_sales(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Active line revenue per month and category, with the category's
    revenue in its previous month with sales and the growth percent."""
    l = _active_lines(lines, orders).where(F.col("order_date").isNotNull()).join(
        products.select("product_id", "category"), "product_id"
    )
    agg = l.groupBy(year_month("order_date").alias("year_month"), "category").agg(F.round(_revenue("line_total"), 2).alias("_rev"))
    # One row per category and month with sales.
    w = Window.partitionBy("category").orderBy("year_month")
    with_prev = agg.select("year_month", "category", "_rev", F.lag("_rev").over(w).alias("_prev"))
    return with_prev.select(
        "year_month", "category", money("_rev").alias("revenue"), money("_prev").alias("prev_revenue"),
        pct(F.col("_rev") - F.col("_prev"), "_prev").alias("growth_pct"),
    )


def endpoint_daily_errors(web: DataFrame) -> DataFrame:
    """Per web endpoint and UTC day: requests, errors (status >= 400) and the
    error rate."""
    agg = web.groupBy("endpoint", utc_date("event_time").alias("day")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("status_code") >= 400).alias("errors")
    )
    return agg.where(F.col("day").isNotNull()).select("endpoint", "day", "requests", "errors", pct("errors", "requests").alias("error_rate_pct"))


def order_status_history(bronze_orders: DataFrame) -> DataFrame:
    """Every landed version of every order in landing order: version number,
    normalised status, landing time and whether the status changed from the
    previous version (true for the first).
    """
    rows = bronze_orders.select(
        "order_id", lower_trim("status").alias("status"), "_ingested_at", "_batch_id", "_source_file",
        "customer_id", "order_date", "payment_method", "total_amount", "shipping_city",
    )
    order = [F.col(c).asc_nulls_first() for c in ("_ingested_at", "_batch_id", "_source_file", "status", "customer_id",
                                                   "order_date", "payment_method", "total_amount", "shipping_city")]
    turn = Window.partitionBy("order_id").orderBy(*order)
    version = F.row_number().over(turn)
    changed = (version == 1) | ~F.col("status").eqNullSafe(F.lag("status").over(turn))
    return rows.select(
        "order_id", version.cast("long").alias("version"), "status", F.col("_ingested_at").alias("landed_at"), changed.alias("status_changed")
    )


# -- jobs over a data set folder -------------------------------------------


@stored("gold.daily_sales")
def daily_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_sales(Silver(spark, source_dir).order_amounts())


def weekly_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekly_sales(Silver(spark, source_dir).order_amounts())


def monthly_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_sales(Silver(spark, source_dir).order_amounts())


def daily_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_orders(Silver(spark, source_dir).order_amounts())


@stored("gold.monthly_sales_by_state")
def monthly_sales_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return monthly_sales_by_state(s.order_amounts(), s.customers())


@stored("gold.rfm_scores")
def rfm_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_scores(Silver(spark, source_dir).order_amounts())


@stored("gold.rfm_segments")
def rfm_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return rfm_segments(rfm_scores(s.order_amounts()), s.customers())


def rfm_segments_by_total_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_segments_by_total(rfm_scores(Silver(spark, source_dir).order_amounts()))


def recency_quantile_score_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return recency_quantile_score(rfm_measures(Silver(spark, source_dir).order_amounts()))


def segment_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return segment_summary(rfm_segments(rfm_scores(s.order_amounts()), s.customers()))


@stored("gold.product_revenue")
def product_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return product_revenue(s.lines(), s.order_amounts())


@stored("gold.product_revenue_monthly")
def product_revenue_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return product_revenue_monthly(s.lines(), s.order_amounts())


@stored("gold.top_customers")
def top_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return top_customers(s.order_amounts(), s.customers())


@stored("gold.mom_growth")
def mom_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return mom_growth(Silver(spark, source_dir).order_amounts())


def never_ordered_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return never_ordered_products(s.products(), s.lines())


@stored("gold.category_revenue")
def category_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return category_revenue(s.lines(), s.products())


def top_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return top_products(s.lines(), s.products())


def top_product_per_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return top_product_per_category(s.lines(), s.products())


def acquisition_cohort_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return acquisition_cohort(Silver(spark, source_dir).customers())


def first_order_cohort_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return first_order_cohort(s.customers(), s.order_amounts())


def customer_lifetime_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_lifetime(Silver(spark, source_dir).order_amounts())


def new_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_customers(Silver(spark, source_dir).order_amounts())


def revenue_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_kpis(Silver(spark, source_dir).order_amounts())


def inventory_health_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory_health(Silver(spark, source_dir).inventory())


def low_stock_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return low_stock_report(s.inventory(), s.products())


def traffic_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic_summary(Silver(spark, source_dir).web_logs())


def endpoint_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return endpoint_stats(Silver(spark, source_dir).web_logs())


def order_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return order_summary(s.order_amounts(), s.customers(), s.lines())


def product_stock_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return product_stock(s.products(), s.inventory())


def item_deltas_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return item_deltas(Silver(spark, source_dir).lines())


def flag_categories_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return flag_categories(s.lines(), s.order_amounts(), s.products())


def email_domain_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return email_domain_counts(Silver(spark, source_dir).customers())


def amount_outliers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return amount_outliers(Silver(spark, source_dir).order_amounts())


def customer_order_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return customer_order_totals(s.customers(), s.order_amounts())


def customer_order_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_order_gaps(Silver(spark, source_dir).order_amounts())


def monthly_category_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Silver(spark, source_dir)
    return monthly_category_sales(s.lines(), s.order_amounts(), s.products())


def endpoint_daily_errors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return endpoint_daily_errors(Silver(spark, source_dir).web_logs())


def order_status_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_status_history(Sources(spark, source_dir).orders)


# -- reference SQL (DuckDB dialect) over the landed tables ------------------
# Ratios are rounded half-up in integer cents so that both engines round the
# same exact value.

from tillroll.plans.silver import SILVER_ORDERS_SQL


def _with_orders(body: str) -> str:
    return f"WITH silver_orders AS ({SILVER_ORDERS_SQL})\n{body}"


def _half_up_sql(cents: str, n: str, scale: int = 100) -> str:
    return f"CAST(sign({cents}) * ((2 * abs({cents}) + ({n})) // (2 * ({n}))) AS DOUBLE) / {scale}"


DAILY_SALES_SQL = _with_orders(f"""
SELECT order_date, CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(28,10))), 2) AS DOUBLE) AS total_revenue,
       COUNT(*) AS order_count, COUNT(DISTINCT customer_id) AS unique_customers,
       {_half_up_sql("CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(28,10))), 2) * 100 AS HUGEINT)", "COUNT(*)")} AS avg_order_value,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS _gold_loaded_at
FROM silver_orders WHERE is_cancelled = false GROUP BY order_date
""")

DAILY_ORDERS_SQL = _with_orders(f"""
SELECT order_date, COUNT(*) AS order_count,
       CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(28,10))), 2) AS DOUBLE) AS revenue,
       CASE WHEN COUNT(total_amount) > 0 THEN
         {_half_up_sql("CAST(SUM(CAST(total_amount AS DECIMAL(28,10))) * 100 AS HUGEINT)", "COUNT(total_amount)")} END AS avg_order_value,
       COUNT(*) FILTER (WHERE is_cancelled) AS cancelled_count
FROM silver_orders GROUP BY order_date
""")

MONTHLY_SALES_SQL = _with_orders(f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(28,10))), 2) AS DOUBLE) AS revenue, COUNT(*) AS order_count,
       {_half_up_sql("CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(28,10))), 2) * 100 AS HUGEINT)", "COUNT(*)")} AS avg_order_value
FROM silver_orders WHERE order_date IS NOT NULL GROUP BY 1
""")

WEEKLY_SALES_SQL = _with_orders(f"""
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start,
       CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(28,10))), 2) AS DOUBLE) AS revenue, COUNT(*) AS order_count,
       {_half_up_sql("CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(28,10))), 2) * 100 AS HUGEINT)", "COUNT(*)")} AS avg_order_value
FROM silver_orders WHERE is_cancelled = false AND order_date IS NOT NULL GROUP BY 1
""")

REVENUE_KPIS_SQL = _with_orders(f"""
SELECT COUNT(*) AS total_orders, COUNT(*) FILTER (WHERE is_cancelled) AS cancelled_orders,
       {_half_up_sql("COUNT(*) FILTER (WHERE is_cancelled) * 1000", "COUNT(*)", 10)} AS cancellation_rate_pct,
       CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(28,10))) FILTER (WHERE NOT is_cancelled), 2) AS DOUBLE) AS active_revenue,
       {_half_up_sql("CAST(SUM(CAST(total_amount AS DECIMAL(28,10))) FILTER (WHERE NOT is_cancelled) * 100 AS HUGEINT)",
                     "COUNT(total_amount) FILTER (WHERE NOT is_cancelled)")} AS avg_active_order,
       COUNT(DISTINCT customer_id) AS distinct_customers, MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date
FROM silver_orders
""")

MOM_GROWTH_SQL = _with_orders("""
SELECT year_month, CAST(rev AS DOUBLE) AS revenue, CAST(prev AS DOUBLE) AS prev_revenue,
       CAST(g AS DOUBLE) AS growth_pct,
       CASE WHEN g > 0 THEN 'growth' WHEN g < 0 THEN 'decline' WHEN g = 0 THEN 'flat' END AS trend
FROM (
  SELECT year_month, rev, prev,
         CASE WHEN prev IS NOT NULL AND prev <> 0 THEN
           sign(rev - prev) * sign(prev) * ((2 * abs(CAST((rev - prev) * 100 AS HUGEINT)) * 1000 + abs(CAST(prev * 100 AS HUGEINT)))
             // (2 * abs(CAST(prev * 100 AS HUGEINT)))) / 10.0 END AS g
  FROM (
    SELECT year_month, rev, lag(rev) OVER (ORDER BY year_month) AS prev
    FROM (SELECT strftime(order_date, '%Y-%m') AS year_month, ROUND(SUM(CAST(total_amount AS DECIMAL(28,10))), 2) AS rev
          FROM silver_orders WHERE is_cancelled = false AND order_date IS NOT NULL GROUP BY 1)
  )
)
""")

REFERENCE_SQL = {
    "daily_sales": DAILY_SALES_SQL,
    "daily_orders": DAILY_ORDERS_SQL,
    "monthly_sales": MONTHLY_SALES_SQL,
    "weekly_sales": WEEKLY_SALES_SQL,
    "revenue_kpis": REVENUE_KPIS_SQL,
    "mom_growth": MOM_GROWTH_SQL,
}

from tillroll.plans.silver import SILVER_CUSTOMERS_SQL, SILVER_LINES_SQL, SILVER_PRODUCTS_SQL


def _with_silver(body: str) -> str:
    body = body.strip()
    if body.upper().startswith("WITH "):
        body = ", " + body[5:]
    return (f"WITH silver_orders AS ({SILVER_ORDERS_SQL}), silver_customers AS ({SILVER_CUSTOMERS_SQL}),\n"
            f"silver_lines AS ({SILVER_LINES_SQL}), silver_products AS ({SILVER_PRODUCTS_SQL})\n{body}")


_SUM_LINES = "ROUND(SUM(CAST(line_total AS DECIMAL(28,10))), 2)"
_SUM_AMOUNT = "ROUND(SUM(CAST(total_amount AS DECIMAL(28,10))), 2)"

PRODUCT_REVENUE_SQL = _with_silver(f"""
SELECT product_id, CAST({_SUM_LINES} AS DOUBLE) AS total_revenue, CAST(SUM(quantity) AS BIGINT) AS units_sold,
       COUNT(DISTINCT order_id) AS order_count,
       CASE WHEN COUNT(line_total) > 0 THEN {_half_up_sql(f"CAST({_SUM_LINES} * 100 AS HUGEINT)", "COUNT(line_total)")} END AS avg_line_value
FROM silver_lines JOIN silver_orders USING (order_id) WHERE NOT is_cancelled GROUP BY product_id
""")

CATEGORY_REVENUE_SQL = _with_silver(f"""
SELECT category, order_count, units, CAST(rev AS DOUBLE) AS revenue, avg_line_value,
       CASE WHEN SUM(rev) OVER () <> 0 THEN
         {_half_up_sql("CAST(rev * 100 AS HUGEINT) * 1000", "CAST(SUM(rev) OVER () * 100 AS HUGEINT)", 10)} END AS revenue_share_pct,
       CAST(rank() OVER (ORDER BY rev DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM (
  SELECT category, COUNT(DISTINCT order_id) AS order_count, CAST(SUM(quantity) AS BIGINT) AS units, {_SUM_LINES} AS rev,
         CASE WHEN COUNT(line_total) > 0 THEN {_half_up_sql(f"CAST({_SUM_LINES} * 100 AS HUGEINT)", "COUNT(line_total)")} END AS avg_line_value
  FROM silver_lines JOIN silver_products USING (product_id) GROUP BY category
)
""")

TOP_CUSTOMERS_SQL = _with_silver(f"""
SELECT customer_id, full_name, city, state, CAST(rev AS DOUBLE) AS total_revenue, order_count,
       {_half_up_sql("CAST(rev * 100 AS HUGEINT)", "order_count")} AS avg_order_value,
       CAST(rank() OVER (ORDER BY rev DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM (SELECT customer_id, {_SUM_AMOUNT} AS rev, COUNT(DISTINCT order_id) AS order_count
      FROM silver_orders WHERE NOT is_cancelled GROUP BY customer_id)
JOIN silver_customers USING (customer_id)
""")

CUSTOMER_ORDER_TOTALS_SQL = _with_silver(f"""
SELECT c.customer_id, c.full_name, coalesce(o.n, 0) AS order_count, coalesce(CAST(o.rev AS DOUBLE), 0.0) AS revenue
FROM silver_customers c LEFT JOIN (
  SELECT customer_id, COUNT(*) AS n, {_SUM_AMOUNT} AS rev FROM silver_orders GROUP BY customer_id
) o USING (customer_id)
""")

ACQUISITION_COHORT_SQL = _with_silver("""
SELECT signup_month, new_customers, CAST(SUM(new_customers) OVER (ORDER BY signup_month) AS BIGINT) AS cumulative_customers
FROM (SELECT strftime(signup_date, '%Y-%m') AS signup_month, COUNT(*) AS new_customers
      FROM silver_customers WHERE signup_date IS NOT NULL GROUP BY 1)
""")

NEW_CUSTOMERS_SQL = _with_silver("""
SELECT customer_id, first_order_date, CAST(DATE '2025-01-01' - first_order_date AS INTEGER) AS days_since_first_order
FROM (SELECT customer_id, MIN(order_date) AS first_order_date FROM silver_orders
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id)
WHERE first_order_date BETWEEN DATE '2025-01-01' - INTERVAL 90 DAY AND DATE '2025-01-01'
""")

RFM_SCORES_SQL = _with_silver("""
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score
FROM (
  SELECT customer_id, recency_days, frequency, monetary,
         CAST(5 - ntile(4) OVER (ORDER BY recency_days NULLS FIRST, customer_id) AS INTEGER) AS r_score,
         CAST(ntile(4) OVER (ORDER BY frequency NULLS FIRST, customer_id) AS INTEGER) AS f_score,
         CAST(ntile(4) OVER (ORDER BY monetary NULLS FIRST, customer_id) AS INTEGER) AS m_score
  FROM (SELECT customer_id, CAST(DATE '2025-01-01' - MAX(order_date) AS INTEGER) AS recency_days,
               COUNT(DISTINCT order_id) AS frequency,
               CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(28,10))), 2) AS DOUBLE) AS monetary
        FROM silver_orders WHERE NOT is_cancelled AND customer_id IS NOT NULL AND order_date IS NOT NULL
        GROUP BY customer_id)
)
""")

NEVER_ORDERED_PRODUCTS_SQL = _with_silver("""
SELECT product_id, product_name, category, unit_price FROM silver_products
WHERE product_id NOT IN (SELECT product_id FROM silver_lines WHERE product_id IS NOT NULL)
""")

EMAIL_DOMAIN_COUNTS_SQL = _with_silver("""
SELECT domain, CAST(SUM(n) AS BIGINT) AS customers, domain IS NULL AS is_invalid
FROM (SELECT CASE WHEN length(email) - length(replace(email, '@', '')) = 1 AND contains(split_part(email, '@', 2), '.')
                  THEN split_part(email, '@', 2) END AS domain, 1 AS n
      FROM silver_customers
      UNION ALL SELECT NULL, 0)
GROUP BY domain
""")

REFERENCE_SQL.update({
    "product_revenue": PRODUCT_REVENUE_SQL,
    "category_revenue": CATEGORY_REVENUE_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "customer_order_totals": CUSTOMER_ORDER_TOTALS_SQL,
    "acquisition_cohort": ACQUISITION_COHORT_SQL,
    "new_customers": NEW_CUSTOMERS_SQL,
    "rfm_scores": RFM_SCORES_SQL,
    "never_ordered_products": NEVER_ORDERED_PRODUCTS_SQL,
    "email_domain_counts": EMAIL_DOMAIN_COUNTS_SQL,
})


SILVER_ORDER_ITEMS_SQL = _with_silver("""
SELECT item_id, order_id, product_id, quantity, unit_price, discount_pct, line_total,
       CAST(rank() OVER (PARTITION BY order_id ORDER BY line_total DESC NULLS LAST) AS INTEGER) AS rank_in_order,
       CAST(ROUND(SUM(CAST(line_total AS DECIMAL(28,10))) OVER (PARTITION BY order_id ORDER BY item_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS running_order_total,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS _silver_loaded_at
FROM silver_lines
""")

ITEM_DELTAS_SQL = _with_silver("""
SELECT item_id, order_id, line_total,
       CAST(dense_rank() OVER (PARTITION BY order_id ORDER BY line_total DESC NULLS LAST) AS INTEGER) AS dense_rank_in_order,
       lag(line_total) OVER w AS prev_item_total,
       CAST(ROUND(CAST(line_total AS DECIMAL(28,10)) - CAST(lag(line_total) OVER w AS DECIMAL(28,10)), 2) AS DOUBLE) AS diff_from_prev
FROM silver_lines
WINDOW w AS (PARTITION BY order_id ORDER BY line_total DESC NULLS LAST, item_id)
""")

MONTHLY_SALES_BY_STATE_SQL = _with_silver(f"""
SELECT strftime(o.order_date, '%Y-%m') AS year_month, c.state, CAST({_SUM_AMOUNT} AS DOUBLE) AS revenue, COUNT(*) AS order_count
FROM silver_orders o LEFT JOIN silver_customers c USING (customer_id)
WHERE NOT o.is_cancelled AND o.order_date IS NOT NULL GROUP BY 1, 2
""")

PRODUCT_REVENUE_MONTHLY_SQL = _with_silver(f"""
SELECT product_id, year_month, CAST(rev AS DOUBLE) AS revenue, units,
       CAST(SUM(rev) OVER (PARTITION BY product_id ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS cumulative_revenue
FROM (SELECT product_id, strftime(order_date, '%Y-%m') AS year_month, {_SUM_LINES} AS rev, CAST(SUM(quantity) AS BIGINT) AS units
      FROM silver_lines JOIN silver_orders USING (order_id) WHERE NOT is_cancelled AND order_date IS NOT NULL GROUP BY 1, 2)
""")

TOP_PRODUCTS_SQL = _with_silver(f"""
SELECT product_name, category, CAST(rev AS DOUBLE) AS revenue, units, revenue_rank FROM (
  SELECT product_name, category, {_SUM_LINES} AS rev, CAST(SUM(quantity) AS BIGINT) AS units,
         CAST(rank() OVER (ORDER BY {_SUM_LINES} DESC NULLS LAST) AS INTEGER) AS revenue_rank
  FROM silver_lines JOIN silver_products USING (product_id) GROUP BY product_name, category
) WHERE revenue_rank <= 5
""")

TOP_PRODUCT_PER_CATEGORY_SQL = _with_silver(f"""
SELECT category, product_id, product_name, CAST(rev AS DOUBLE) AS revenue FROM (
  SELECT category, product_id, product_name, {_SUM_LINES} AS rev,
         MAX({_SUM_LINES}) OVER (PARTITION BY category) AS best
  FROM silver_lines JOIN silver_products USING (product_id) GROUP BY category, product_id, product_name
) WHERE rev = best
""")

FIRST_ORDER_COHORT_SQL = _with_silver("""
SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS signup_month, first_order_date,
       CAST(date_trunc('month', first_order_date) AS DATE) AS first_order_month,
       CAST(CASE WHEN signup_date IS NULL OR first_order_date IS NULL THEN NULL
                 WHEN first_order_date >= signup_date THEN
                   (year(first_order_date) - year(signup_date)) * 12 + month(first_order_date) - month(signup_date)
                   - CASE WHEN day(first_order_date) < day(signup_date) THEN 1 ELSE 0 END
                 ELSE -((year(signup_date) - year(first_order_date)) * 12 + month(signup_date) - month(first_order_date)
                   - CASE WHEN day(signup_date) < day(first_order_date) THEN 1 ELSE 0 END) END AS INTEGER) AS months_to_first_order
FROM silver_customers LEFT JOIN (
  SELECT customer_id, MIN(order_date) AS first_order_date FROM silver_orders
  WHERE NOT is_cancelled AND order_date IS NOT NULL GROUP BY customer_id
) USING (customer_id)
""")

RECENCY_QUANTILE_SCORE_SQL = _with_silver("""
WITH r AS (
  SELECT customer_id, CAST(DATE '2025-01-01' - MAX(order_date) AS INTEGER) AS recency_days
  FROM silver_orders WHERE NOT is_cancelled AND customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
), e AS (
  SELECT quantile_cont(recency_days, 0.25) AS e1, quantile_cont(recency_days, 0.5) AS e2, quantile_cont(recency_days, 0.75) AS e3 FROM r
)
SELECT customer_id, recency_days,
       CAST(5 - CASE WHEN recency_days <= e1 THEN 1 WHEN recency_days <= e2 THEN 2 WHEN recency_days <= e3 THEN 3 ELSE 4 END AS INTEGER)
         AS r_quantile_score
FROM r, e
""")

INVENTORY_HEALTH_SQL = r"""
WITH inv AS (
  SELECT * FROM (
    SELECT product_id, upper(regexp_replace(warehouse_id, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS wh, stock_qty, reorder_level,
           CASE WHEN regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(last_updated AS DATE) END AS lu,
           _ingested_at, _batch_id, _source_file
    FROM bronze_inventory)
  QUALIFY row_number() OVER (PARTITION BY product_id, wh ORDER BY lu DESC NULLS LAST, _ingested_at DESC, _batch_id DESC,
                             _source_file DESC, stock_qty DESC NULLS LAST, reorder_level DESC NULLS LAST) = 1
)
SELECT COUNT(*) AS stock_rows, COUNT(*) FILTER (WHERE stock_qty <= reorder_level) AS low_stock,
       COUNT(*) FILTER (WHERE stock_qty = 0) AS out_of_stock,
       CAST((2 * 1000 * COUNT(*) FILTER (WHERE stock_qty <= reorder_level) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10 AS low_stock_pct,
       CAST(ROUND(SUM(CAST(stock_qty AS DECIMAL(38,10))) / COUNT(stock_qty), 1) AS DOUBLE) AS avg_stock,
       CAST(ROUND(SUM(CAST(DATE '2025-01-01' - lu AS DECIMAL(38,10))) / COUNT(lu), 1) AS DOUBLE) AS avg_days_since_update
FROM inv
"""

REFERENCE_SQL.update({
    "silver_order_items": SILVER_ORDER_ITEMS_SQL,
    "item_deltas": ITEM_DELTAS_SQL,
    "monthly_sales_by_state": MONTHLY_SALES_BY_STATE_SQL,
    "product_revenue_monthly": PRODUCT_REVENUE_MONTHLY_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "top_product_per_category": TOP_PRODUCT_PER_CATEGORY_SQL,
    "first_order_cohort": FIRST_ORDER_COHORT_SQL,
    "recency_quantile_score": RECENCY_QUANTILE_SCORE_SQL,
    "inventory_health": INVENTORY_HEALTH_SQL,
})

from tillroll.plans.logs import PARSE_WEB_ACCESS_LOG_SQL

_WEB = f"""WITH parsed AS ({PARSE_WEB_ACCESS_LOG_SQL}),
web AS (SELECT _source_file, line_num, ip, user, event_time, upper(method) AS method,
               regexp_replace(endpoint, '^[\\s\\x{{00A0}}]+|[\\s\\x{{00A0}}]+$', '', 'g') AS endpoint, status_code, response_size,
               referrer, user_agent FROM parsed)
"""

TRAFFIC_SUMMARY_SQL = _WEB + """
SELECT COUNT(*) AS total_requests, COUNT(DISTINCT ip) AS distinct_ips,
       COUNT(*) FILTER (WHERE status_code = 200) AS ok_200, COUNT(*) FILTER (WHERE status_code = 403) AS forbidden_403,
       COUNT(*) FILTER (WHERE status_code = 404) AS not_found_404, COUNT(*) FILTER (WHERE status_code = 500) AS server_error_500,
       COUNT(*) FILTER (WHERE status_code >= 400) AS errors,
       CAST((2 * 1000 * COUNT(*) FILTER (WHERE status_code >= 400) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10 AS error_rate_pct
FROM web
"""

ENDPOINT_STATS_SQL = _WEB + """
SELECT endpoint, COUNT(*) AS hits, COUNT(*) FILTER (WHERE status_code = 200) AS ok_hits,
       COUNT(*) FILTER (WHERE status_code = 404) AS not_found_hits, COUNT(*) FILTER (WHERE status_code = 500) AS server_error_hits,
       COUNT(*) FILTER (WHERE status_code NOT IN (200, 301, 302)) AS error_hits,
       COUNT(*) FILTER (WHERE status_code >= 400) AS error_count,
       CAST((2 * 1000 * COUNT(*) FILTER (WHERE status_code >= 400) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10 AS error_rate_pct,
       CASE WHEN COUNT(response_size) > 0 THEN
         CAST((2 * CAST(SUM(response_size) AS HUGEINT) * 100 + COUNT(response_size)) // (2 * COUNT(response_size)) AS DOUBLE) / 100
       END AS avg_bytes
FROM web GROUP BY endpoint
"""

FIRST_SEEN_REQUESTS_SQL = _WEB + """
SELECT ip, event_time AS first_seen, endpoint, status_code, requests FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY ip) AS requests,
         row_number() OVER (PARTITION BY ip ORDER BY event_time NULLS LAST, _source_file, line_num) AS k
  FROM web
) WHERE k = 1
"""

REFERENCE_SQL.update({
    "traffic_summary": TRAFFIC_SUMMARY_SQL,
    "endpoint_stats": ENDPOINT_STATS_SQL,
})

_INVENTORY = r"""
SELECT product_id, wh AS warehouse_id, stock_qty, reorder_level, lu AS last_updated,
       stock_qty <= reorder_level AS is_low_stock, CAST(DATE '2025-01-01' - lu AS INTEGER) AS days_since_update
FROM (
  SELECT product_id, upper(regexp_replace(warehouse_id, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS wh, stock_qty, reorder_level,
         CASE WHEN regexp_full_match(last_updated, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(last_updated AS DATE) END AS lu,
         _ingested_at, _batch_id, _source_file
  FROM bronze_inventory)
QUALIFY row_number() OVER (PARTITION BY product_id, wh ORDER BY lu DESC NULLS LAST, _ingested_at DESC, _batch_id DESC,
                           _source_file DESC, stock_qty DESC NULLS LAST, reorder_level DESC NULLS LAST) = 1
"""

SILVER_INVENTORY_SQL = f"SELECT *, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS _silver_loaded_at FROM ({_INVENTORY})"

PRODUCT_STOCK_SQL = _with_silver(f"""
SELECT p.product_id, p.product_name, p.category, p.unit_price, i.warehouse_id, i.stock_qty, i.reorder_level, i.is_low_stock
FROM silver_products p LEFT JOIN ({_INVENTORY}) i USING (product_id)
""")

LOW_STOCK_REPORT_SQL = _with_silver(f"""
SELECT i.product_id, i.warehouse_id, p.product_name, p.category, i.stock_qty, i.reorder_level,
       i.reorder_level - i.stock_qty AS shortfall
FROM ({_INVENTORY}) i LEFT JOIN silver_products p USING (product_id) WHERE i.is_low_stock
""")

ORDER_SUMMARY_SQL = _with_silver("""
SELECT o.order_id, o.customer_id, o.order_date, o.status, o.total_amount, c.full_name AS customer_name, c.city, c.state,
       coalesce(n.item_count, 0) AS item_count
FROM silver_orders o LEFT JOIN silver_customers c USING (customer_id)
LEFT JOIN (SELECT order_id, COUNT(*) AS item_count FROM silver_lines WHERE order_id IS NOT NULL GROUP BY order_id) n USING (order_id)
""")

_SEGMENTS = f"""
SELECT s.*, CASE WHEN r_score >= 4 AND f_score >= 3 AND m_score >= 3 THEN 'Champion'
                 WHEN f_score >= 3 AND m_score >= 3 THEN 'Loyal'
                 WHEN r_score <= 2 AND f_score >= 2 THEN 'At Risk' ELSE 'Lost' END AS segment,
       c.full_name, c.city, c.state
FROM ({RFM_SCORES_SQL}) s LEFT JOIN ({SILVER_CUSTOMERS_SQL}) c USING (customer_id)
"""

RFM_SEGMENTS_SQL = _SEGMENTS

RFM_SEGMENTS_BY_TOTAL_SQL = f"""
SELECT customer_id, rfm_score, CASE WHEN rfm_score >= 10 THEN 'Champion' WHEN rfm_score >= 7 THEN 'Loyal'
                                    WHEN rfm_score >= 4 THEN 'At Risk' ELSE 'Lost' END AS segment
FROM ({RFM_SCORES_SQL})
"""

SEGMENT_SUMMARY_SQL = f"""
SELECT segment, COUNT(*) AS customers,
       CAST(ROUND(SUM(CAST(monetary AS DECIMAL(28,10))) / COUNT(monetary), 2) AS DOUBLE) AS avg_spend,
       CAST((2 * SUM(recency_days) * 10 + COUNT(recency_days)) // (2 * COUNT(recency_days)) AS DOUBLE) / 10 AS avg_recency_days
FROM ({_SEGMENTS}) GROUP BY segment
"""

REFERENCE_SQL.update({
    "silver_inventory": SILVER_INVENTORY_SQL,
    "product_stock": PRODUCT_STOCK_SQL,
    "low_stock_report": LOW_STOCK_REPORT_SQL,
    "order_summary": ORDER_SUMMARY_SQL,
    "rfm_segments": RFM_SEGMENTS_SQL,
    "rfm_segments_by_total": RFM_SEGMENTS_BY_TOTAL_SQL,
    "segment_summary": SEGMENT_SUMMARY_SQL,
})

SILVER_STORES_SQL = r"""
SELECT store_id, regexp_replace(store_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS store_name,
       array_to_string(list_transform(string_split(lower(regexp_replace(city, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), ' '),
                                      lambda w: upper(w[1:1]) || w[2:]), ' ') AS city,
       upper(regexp_replace(state, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS state,
       CASE WHEN regexp_full_match(regexp_replace(lat, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(regexp_replace(lat, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS DOUBLE) END AS lat,
       CASE WHEN regexp_full_match(regexp_replace(lon, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(regexp_replace(lon, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS DOUBLE) END AS lon,
       CASE WHEN regexp_full_match(opened_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(opened_date AS DATE) END AS opened_date,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS _silver_loaded_at
FROM bronze_stores
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY _ingested_at DESC, _batch_id DESC, _source_file DESC,
                           store_name DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, lat DESC NULLS LAST,
                           lon DESC NULLS LAST, opened_date DESC NULLS LAST) = 1
"""

SILVER_WEB_LOGS_SQL = _WEB + """
SELECT _source_file, line_num, ip, user, event_time, method, endpoint, status_code, response_size, referrer, user_agent,
       status_code >= 400 AS is_error,
       CASE WHEN response_size IS NOT NULL THEN
         CAST((2 * CAST(response_size AS HUGEINT) * 100 + 1024) // (2 * 1024) AS DOUBLE) / 100 END AS response_kb,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS _silver_loaded_at
FROM web
"""

FLAG_CATEGORIES_SQL = _with_silver("""
WITH l AS (
  SELECT i.order_id, i.line_total, o.is_cancelled, p.category
  FROM silver_lines i JOIN silver_orders o USING (order_id) JOIN silver_products p USING (product_id)
), overall AS (SELECT SUM(CAST(line_total AS DECIMAL(38,10))) AS s, COUNT(line_total) AS n FROM l),
per AS (
  SELECT category, COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT CASE WHEN is_cancelled THEN order_id END) AS cancelled,
         SUM(CAST(line_total AS DECIMAL(38,10))) AS s, COUNT(line_total) AS n
  FROM l WHERE category IS NOT NULL GROUP BY category
), flagged AS (
  SELECT per.category, per.orders, per.cancelled, per.s, per.n,
         list_filter([CASE WHEN per.orders < 3 THEN 'few orders' END, CASE WHEN per.cancelled > 1 THEN 'high cancels' END,
                      CASE WHEN per.s * overall.n < overall.s * per.n THEN 'low avg' END], lambda x: x IS NOT NULL) AS f
  FROM per, overall
)
SELECT category, orders, cancelled,
       CAST(sign(s) * ((2 * abs(CAST(s * 100 AS HUGEINT)) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_line,
       array_to_string(f, ', ') AS flags
FROM flagged WHERE len(f) > 0
""")

REFERENCE_SQL.update({
    "silver_stores": SILVER_STORES_SQL,
    "silver_web_logs": SILVER_WEB_LOGS_SQL,
    "flag_categories": FLAG_CATEGORIES_SQL,
})

from tillroll.plans.api import LIVE_WEATHER_CURRENT_SQL

SILVER_WEATHER_SQL = rf"""
WITH r AS (
  SELECT d.city AS raw_city, 'file' AS feed,
         coalesce(CAST(CASE WHEN regexp_full_match(d.date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(d.date AS DATE) END
                       AS TIMESTAMPTZ), TRY_CAST(fetched_at AS TIMESTAMPTZ)) AS reading_time,
         d.temp_c, d.humidity_pct, CAST(NULL AS DOUBLE) AS wind_kmh, CAST(NULL AS INTEGER) AS weather_code,
         regexp_replace(d.condition, '^[\s\x{{00A0}}]+|[\s\x{{00A0}}]+$', '', 'g') AS condition
  FROM (SELECT *, unnest(data) AS d FROM weather_responses)
  UNION ALL
  SELECT city, 'live', fetched_at, temp_c, humidity_pct, wind_kmh, weather_code, CAST(NULL AS VARCHAR)
  FROM ({LIVE_WEATHER_CURRENT_SQL})
), c AS (
  SELECT array_to_string(list_transform(string_split(lower(regexp_replace(raw_city, '^[\s\x{{00A0}}]+|[\s\x{{00A0}}]+$', '', 'g')), ' '),
                                        lambda w: upper(w[1:1]) || w[2:]), ' ') AS city, * EXCLUDE (raw_city)
  FROM r
)
SELECT city, feed, reading_time, temp_c, humidity_pct, wind_kmh, weather_code, condition FROM c
WHERE city IS NOT NULL AND city <> ''
QUALIFY row_number() OVER (PARTITION BY city ORDER BY reading_time DESC NULLS LAST, feed = 'live' DESC, temp_c DESC NULLS LAST,
                           feed DESC, humidity_pct DESC NULLS LAST, wind_kmh DESC NULLS LAST, weather_code DESC NULLS LAST,
                           condition DESC NULLS LAST) = 1
"""

CUSTOMER_LIFETIME_SQL = _with_silver(f"""
SELECT customer_id, first_order, last_order, CAST(last_order - first_order AS INTEGER) AS tenure_days,
       ROUND(ROUND(CASE WHEN day(last_order) = day(first_order) OR (last_order = last_day(last_order) AND first_order = last_day(first_order))
                        THEN m ELSE m + (day(last_order) - day(first_order)) / 31.0 END, 8), 2) AS tenure_months,
       order_count, CAST(rev AS DOUBLE) AS lifetime_value
FROM (SELECT customer_id, MIN(order_date) AS first_order, MAX(order_date) AS last_order, COUNT(*) AS order_count, {_SUM_AMOUNT} AS rev,
             (year(MAX(order_date)) - year(MIN(order_date))) * 12 + month(MAX(order_date)) - month(MIN(order_date)) AS m
      FROM silver_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id)
""")

REFERENCE_SQL.update({
    "silver_weather": SILVER_WEATHER_SQL,
    "customer_lifetime": CUSTOMER_LIFETIME_SQL,
})

CUSTOMER_ORDER_GAPS_SQL = _with_silver("""
SELECT customer_id, order_id, order_date, prev_order_date, CAST(order_date - prev_order_date AS INTEGER) AS gap_days,
       CASE WHEN n > 1 THEN CAST((2 * span * 10 + (n - 1)) // (2 * (n - 1)) AS DOUBLE) / 10 END AS mean_gap_days
FROM (
  SELECT customer_id, order_id, order_date,
         lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS prev_order_date,
         COUNT(*) OVER (PARTITION BY customer_id) AS n,
         MAX(order_date) OVER (PARTITION BY customer_id) - MIN(order_date) OVER (PARTITION BY customer_id) AS span
  FROM silver_orders WHERE NOT is_cancelled AND order_date IS NOT NULL AND customer_id IS NOT NULL
)
""")

MONTHLY_CATEGORY_SALES_SQL = _with_silver(f"""
SELECT year_month, category, CAST(rev AS DOUBLE) AS revenue, CAST(prev AS DOUBLE) AS prev_revenue,
       CASE WHEN prev IS NOT NULL AND prev <> 0 THEN
         sign(rev - prev) * sign(prev) * ((2 * abs(CAST((rev - prev) * 100 AS HUGEINT)) * 1000 + abs(CAST(prev * 100 AS HUGEINT)))
           // (2 * abs(CAST(prev * 100 AS HUGEINT)))) / 10.0 END AS growth_pct
FROM (
  SELECT year_month, category, rev, lag(rev) OVER (PARTITION BY category ORDER BY year_month) AS prev
  FROM (SELECT strftime(o.order_date, '%Y-%m') AS year_month, p.category, {_SUM_LINES} AS rev
        FROM silver_lines i JOIN silver_orders o USING (order_id) JOIN silver_products p USING (product_id)
        WHERE NOT o.is_cancelled AND o.order_date IS NOT NULL GROUP BY 1, 2)
)
""")

REFERENCE_SQL.update({
    "customer_order_gaps": CUSTOMER_ORDER_GAPS_SQL,
    "monthly_category_sales": MONTHLY_CATEGORY_SALES_SQL,
})

ENDPOINT_DAILY_ERRORS_SQL = _WEB + """
SELECT endpoint, CAST(timezone('UTC', event_time) AS DATE) AS day, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE status_code >= 400) AS errors,
       CAST((2 * 1000 * COUNT(*) FILTER (WHERE status_code >= 400) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10 AS error_rate_pct
FROM web WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

ORDER_STATUS_HISTORY_SQL = r"""
SELECT order_id, version, status, _ingested_at AS landed_at,
       CASE WHEN version = 1 THEN true ELSE status IS DISTINCT FROM prev END AS status_changed
FROM (
  SELECT *, lag(status) OVER w AS prev, row_number() OVER w AS version
  FROM (SELECT order_id, lower(regexp_replace(status, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS status, _ingested_at, _batch_id,
               _source_file, customer_id, order_date, payment_method, total_amount, shipping_city FROM bronze_orders)
  WINDOW w AS (PARTITION BY order_id ORDER BY _ingested_at, _batch_id, _source_file, status NULLS FIRST, customer_id NULLS FIRST,
               order_date NULLS FIRST, payment_method NULLS FIRST, total_amount NULLS FIRST, shipping_city NULLS FIRST)
)
"""

REFERENCE_SQL.update({
    "endpoint_daily_errors": ENDPOINT_DAILY_ERRORS_SQL,
    "order_status_history": ORDER_STATUS_HISTORY_SQL,
})
