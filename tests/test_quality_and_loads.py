from datetime import date, datetime, timezone
from tillroll.plans.quality import batch_gate, quality_report, quarantine_orders

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
ORDER_SCHEMA = ("order_id string, customer_id string, order_date string, status string, payment_method string, "
                "total_amount double, shipping_city string, _source_file string, _ingested_at timestamp, _batch_id string")


def _bronze(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def test_quality_report_counts_planted_defects(spark):
    customers = spark.createDataFrame([("C1", "a@b.co", "A B"), ("C1", None, None)], "customer_id string, email string, full_name string")
    orders = spark.createDataFrame(
        [("O1", "C1", date(2024, 1, 1), 10.0), ("O2", "C9", None, -1.0), ("O3", None, date(2024, 1, 2), None)],
        "order_id string, customer_id string, order_date date, total_amount double",
    )
    items = spark.createDataFrame([("I1", "O1", "P1", 1, 5.0), ("I2", "O7", "P9", 0, -1.0)],
                                  "item_id string, order_id string, product_id string, quantity int, line_total double")
    products = spark.createDataFrame([("P1",)], "product_id string")
    inventory = spark.createDataFrame([(-3,), (None,)], "stock_qty int")
    r = {x["check_name"]: x for x in quality_report(
        {"customers": customers, "orders": orders, "order_items": items, "products": products, "inventory": inventory}).collect()}
    assert len(r) == 22
    assert r["customers.customer_id unique"]["violations"] == 1
    assert r["customers.email not null"]["detail"] == "1 nulls"
    assert r["orders.customer_id references customers"]["violations"] == 2
    assert r["order_items.order_id references orders"]["violations"] == 1
    assert r["orders.total_amount > 0"]["violations"] == 1
    assert r["inventory.stock_qty >= 0"]["violations"] == 1
    assert r["products.product_id unique"]["status"] == "PASS"


def test_quarantine_lists_every_broken_rule_in_order(spark):
    o = spark.createDataFrame([("O1", None, None, 0.0, "lost", "gift_card"), ("O2", "C1", date(2024, 1, 1), 5.0, "shipped", "cash")],
                              "order_id string, customer_id string, order_date date, total_amount double, status string, payment_method string")
    got = {r["order_id"]: r["reasons"] for r in quarantine_orders(o).collect()}
    assert got["O1"] == ["missing customer_id", "missing order_date", "non-positive total_amount", "unknown status", "unknown payment_method"]
    assert got["O2"] == []


def test_batch_gate_skips_batches_after_the_first_failure(spark):
    def rows(batch, at, good, bad):
        return [(f"{batch}-{i}", "C1", "2024-01-01", "x", "cash", 10.0, "c", "f", at, batch) for i in range(good)] + [
            (f"{batch}-b{i}", "C1", "bad", "x", "cash", 10.0, "c", "f", at, batch) for i in range(bad)]
    data = rows("b1", datetime(2024, 1, 1), 4, 1) + rows("b2", datetime(2024, 1, 2), 2, 1) + rows("b3", datetime(2024, 1, 3), 4, 3) + rows("b4", datetime(2024, 1, 4), 5, 0)
    got = {r["batch_id"]: r for r in batch_gate(_bronze(spark, data)).collect()}
    assert [got[b]["corrupt_pct"] for b in ("b1", "b2", "b3")] == [20.0, 33.3, 42.9]
    assert [got[b]["status"] for b in ("b1", "b2", "b3", "b4")] == ["pass", "pass", "fail", "skipped"]
    assert got["b4"]["total_rows"] is None
