"""Deliveries, restated revenue, linked accounts and checkout visits over small made-up tables."""

import random
from datetime import datetime

from tillroll.plans import customers, fulfilment, visits
from tillroll.plans.silver import order_amounts

ORDER = ("order_id string, customer_id string, order_date string, status string, total_amount double, "
         "_ingested_at timestamp, _batch_id string, _source_file string")


def _orders(spark, rows):
    return spark.createDataFrame([(o, "C", day, status, amount, at, "b", "f") for o, day, status, amount, at in rows], ORDER)


def test_deliveries_count_from_the_first_delivered_row(spark):
    rows = [
        ("O1", "2024-01-01", " Delivered", 1.0, datetime(2024, 1, 3)), ("O1", "2024-01-01", "pending", 1.0, datetime(2024, 1, 9)),
        ("O2", "2024-01-01", "delivered", 1.0, datetime(2024, 1, 9)), ("O3", "2024-01-31", "shipped", 1.0, datetime(2024, 2, 1)),
        ("O4", "2024-02-01", None, 1.0, datetime(2024, 2, 1)), (None, "2024-01-02", "delivered", 1.0, datetime(2024, 1, 1)),
    ]
    bronze = _orders(spark, rows)
    got = sorted(map(tuple, fulfilment.delivery_times(bronze, order_amounts(bronze)).collect()))
    assert got == [("2024-01", 3, 2, 8, 1, 1), ("2024-02", 0, None, None, 0, 0)]


def test_restated_revenue_explains_every_change(spark):
    open_, closed = datetime(2024, 6, 5, 23, 59), datetime(2024, 6, 6)  # the books of May close at midnight
    rows = [
        ("kept", "2024-05-02", None, 10.0, open_), ("late", "2024-05-02", "pending", 20.0, closed),
        ("dropped", "2024-05-02", "pending", 40.0, open_), ("dropped", "2024-05-02", "cancelled", 40.0, closed),
        ("mended", "2024-05-02", "pending", 80.0, open_), ("mended", "2024-05-02", "pending", 81.5, closed),
        ("moved", "2024-05-31", "pending", 5.0, open_), ("moved", "2024-06-01", "pending", 5.0, closed),
    ]
    got = sorted(map(tuple, fulfilment.revenue_restatements(_orders(spark, rows)).collect()))
    assert got == [("2024-05", 135.0, 111.5, 20.0, -40.0, -3.5), ("2024-06", 5.0, 5.0, 0.0, 0.0, 0.0)]


def test_accounts_link_through_long_chains_and_shared_numbers(spark):
    # A chain of 60 accounts, each sharing its phone with the one before and its email with the next.
    ids = [f"C{i:03}" for i in range(60)]
    random.Random(1).shuffle(ids)
    rows = [(c, f"m{(i + 1) // 2}@x.org", f"555-000-{1000 + i // 2}") for i, c in enumerate(ids)]
    rows += [(f"D{i}", None, "(555) 111 2222") for i in range(30)]
    rows += [("E1", "no-at", "123"), ("E2", "no-at", "123"), ("E3", None, None), (None, "m1@x.org", None)]
    table = spark.createDataFrame(rows, "customer_id string, email string, phone string")
    got = {r[0]: tuple(r[1:]) for r in customers.master_customer_ids(table).collect()}
    want = {c: ("C000", 60) for c in ids} | {f"D{i}": ("D0", 30) for i in range(30)}
    assert got == want | {"E1": ("E1", 1), "E2": ("E2", 1), "E3": ("E3", 1), None: (None, 1)}


def test_funnel_steps_count_only_in_order(spark):
    trips = {
        "a": ["/products?x=1", "/about", "/cart", "/checkout"], "b": ["/cart", "/products/7", "/checkout"],
        "c": ["/checkout", "/products", "/cart"], "d": ["/productsx", "/Cart"], "e": ["/products", "!/cart", "/checkout"],
    }
    rows = [(ip, datetime(2024, 1, 1, 23, 50 + n), "f", n, page[0] == "!", page.lstrip("!")) for ip, pages in trips.items() for n, page in enumerate(pages)]
    rows.append(("a", datetime(2024, 1, 2, 9), "f", 9, False, "/checkout"))
    web = spark.createDataFrame(rows, "ip string, event_time timestamp, _source_file string, line_num long, is_error boolean, endpoint string")
    got = [(str(r[0]), *r[1:]) for r in visits.checkout_funnel(web).orderBy("visit_date").collect()]
    assert got == [("2024-01-01", 5, 4, 2, 1, 20.0), ("2024-01-02", 1, 0, 0, 0, 0.0)]
