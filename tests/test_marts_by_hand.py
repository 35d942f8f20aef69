"""Marts against rows worked out by hand from a few small orders."""

from datetime import date

from tillroll.plans import gold, subtotals
from tillroll.plans.silver import order_amounts, silver_orders


def _orders(spark):
    rows = [
        ("O1", "C1", date(2024, 1, 1), "delivered", 10.00, False),
        ("O2", "C1", date(2024, 1, 1), "pending", 20.01, False),
        ("O3", "C2", date(2024, 1, 1), "cancelled", 500.00, True),
        ("O4", "C2", date(2024, 1, 2), "shipped", 0.05, False),
        ("O5", "C3", date(2024, 1, 2), "shipped", None, False),
    ]
    return spark.createDataFrame(
        rows, "order_id string, customer_id string, order_date date, status string, total_amount double, is_cancelled boolean"
    )


def _lines(spark):
    rows = [("I1", "O1", "P1", 2, 10.00), ("I2", "O2", "P1", 1, 5.00), ("I3", "O2", "P2", 1, 15.01), ("I4", "O3", "P2", 9, 500.00)]
    return spark.createDataFrame(rows, "item_id string, order_id string, product_id string, quantity int, line_total double")


def test_daily_sales_leaves_out_cancelled_orders_and_rounds_half_up(spark):
    got = {r["order_date"]: tuple(r)[1:5] for r in gold.daily_sales(_orders(spark)).collect()}
    # 30.01 / 2 = 15.005 and 0.05 / 2 = 0.025: both halves round up.
    assert got == {date(2024, 1, 1): (30.01, 2, 1, 15.01), date(2024, 1, 2): (0.05, 2, 2, 0.03)}


def test_item_deltas_rank_ties_together_and_compare_neighbours(spark):
    rows = [("I1", "O1", 5.0), ("I2", "O1", 9.0), ("I3", "O1", 9.0), ("I4", None, 7.0), ("I5", None, 7.5)]
    lines = spark.createDataFrame(rows, "item_id string, order_id string, line_total double")
    got = {r["item_id"]: (r["dense_rank_in_order"], r["prev_item_total"], r["diff_from_prev"]) for r in gold.item_deltas(lines).collect()}
    assert got == {"I2": (1, None, None), "I3": (1, 9.0, 0.0), "I1": (2, 9.0, -4.0), "I5": (1, None, None), "I4": (2, 7.5, -0.5)}


def test_flag_categories_compares_with_the_mean_over_all_lines(spark):
    products = spark.createDataFrame([("P1", "TOYS"), ("P2", "BOOKS")], "product_id string, category string")
    got = {r["category"]: tuple(r)[1:] for r in gold.flag_categories(_lines(spark), _orders(spark), products).collect()}
    assert got == {"TOYS": (2, 0, 7.5, "few orders, low avg"), "BOOKS": (2, 1, 257.51, "few orders")}


def test_sales_cube_keeps_a_missing_state_apart_from_the_subtotal(spark):
    products = spark.createDataFrame([("P1", "TOYS"), ("P2", "BOOKS")], "product_id string, category string")
    customers = spark.createDataFrame([("C1", None), ("C2", "NY"), ("C3", "NY")], "customer_id string, state string")
    got = {tuple(r)[:4]: (r["revenue"], r["lines"]) for r in subtotals.sales_cube(_lines(spark), _orders(spark), customers, products).collect()}
    # The only active lines belong to a customer without a state.
    assert got == {
        (None, "TOYS", False, False): (15.0, 2), (None, "BOOKS", False, False): (15.01, 1), (None, "ALL", False, True): (30.01, 3),
        ("ALL", "TOYS", True, False): (15.0, 2), ("ALL", "BOOKS", True, False): (15.01, 1), ("ALL", "ALL", True, True): (30.01, 3),
    }


def test_orders_without_a_status_are_active(spark):
    rows = [("O1", "C1", "2024-01-01", None, 10.0), ("O2", "C1", "2024-01-01", " CANCELLED ", 99.0), ("O3", "C1", "2024-01-02", "shipped", 5.0)]
    bronze = spark.createDataFrame(
        rows, "order_id string, customer_id string, order_date string, status string, total_amount double"
    ).selectExpr("*", "'cash' AS payment_method", "'Springfield' AS shipping_city", "'orders.csv' AS _source_file",
                 "TIMESTAMP '2024-02-01 00:00:00' AS _ingested_at", "'1' AS _batch_id")
    for conformed in (silver_orders(bronze), order_amounts(bronze)):
        assert {r["order_id"]: r["is_cancelled"] for r in conformed.collect()} == {"O1": False, "O2": True, "O3": False}
    orders = silver_orders(bronze)
    assert {r["order_date"]: r["total_revenue"] for r in gold.daily_sales(orders).collect()} == {date(2024, 1, 1): 10.0, date(2024, 1, 2): 5.0}
    (scored,) = gold.rfm_scores(orders, date(2024, 1, 11)).collect()
    assert (scored["frequency"], scored["monetary"]) == (2, 15.0)


def test_percentages_are_rounded_once(spark):
    # 0.04999999% growth is below half of the last digit shown.
    rows = [("O1", "C1", date(2024, 1, 1), 100000000.0, False), ("O2", "C1", date(2024, 2, 1), 100049999.99, False)]
    orders = spark.createDataFrame(rows, "order_id string, customer_id string, order_date date, total_amount double, is_cancelled boolean")
    last = gold.mom_growth(orders).where("year_month = '2024-02'").first()
    assert (last["growth_pct"], last["trend"]) == (0.0, "flat")
    products = spark.createDataFrame([("P1", "TOYS"), ("P2", "BOOKS")], "product_id string, category string").selectExpr("*", "'x' AS product_name")
    lines = spark.createDataFrame(
        [("O1", "P1", 1, 49999.99), ("O1", "P2", 1, 99950000.01)], "order_id string, product_id string, quantity int, line_total double"
    )
    shares = {r["category"]: r["revenue_share_pct"] for r in gold.category_revenue(lines, products).collect()}
    assert shares == {"TOYS": 0.0, "BOOKS": 100.0}


def test_email_domains_always_have_one_row_for_invalid_addresses(spark):
    def counts(emails):
        customers = spark.createDataFrame([(e,) for e in emails], "email string")
        return {(r["domain"], r["is_invalid"]): r["customers"] for r in gold.email_domain_counts(customers).collect()}

    assert counts(["a@b.c", "@b.c", "a@.c"]) == {("b.c", False): 2, (".c", False): 1, (None, True): 0}
    assert counts(["a@b", "a@@b.c", None]) == {(None, True): 3}
