"""Visits, customer histories and assortment questions over small made-up tables."""

import itertools
import random
from datetime import date, datetime, timedelta

from tillroll.plans import assortment, customers, visits
from tillroll.plans.landing import profile_columns, profile_csv

REQUEST = "ip string, event_time timestamp, _source_file string, line_num long, is_error boolean, endpoint string"


def _plain_sessions(rows, gap):
    """Go through each visitor's requests in turn."""
    found = []
    for ip, mine in itertools.groupby(sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])), key=lambda r: r[0]):
        last = None
        for r in mine:
            if last is None or r[1] - last > gap:
                found.append([ip, r[1], r[1], 0, 0, r[5], r[5]])
            last = r[1]
            s = found[-1]
            s[2], s[3], s[4], s[6] = r[1], s[3] + 1, s[4] + r[4], r[5]
    return sorted(map(tuple, found))


def test_sessions_match_a_plain_pass(spark):
    rng = random.Random(4)
    start = datetime(2024, 2, 28, 22, 0)
    rows = []
    for n in range(900):
        # One address sends most requests; pauses of exactly 30 minutes are common.
        ip = rng.choice(["busy", "busy", "busy", "a", "b"])
        at = start + timedelta(minutes=10 * rng.randrange(900), seconds=rng.choice([0, 0, 0, 1]))
        rows.append((ip, at, f"f{n % 3}", n, rng.random() < 0.2, f"/{n}"))
    got = visits.web_sessions(spark.createDataFrame(rows, REQUEST).repartition(7))
    assert sorted(map(tuple, got.collect())) == _plain_sessions(rows, timedelta(minutes=30))
    got = visits.web_sessions(spark.createDataFrame(rows, REQUEST), gap_minutes=120)
    assert sorted(map(tuple, got.collect())) == _plain_sessions(rows, timedelta(minutes=120))


def test_requests_without_time_form_one_session(spark):
    rows = [("a", None, "f", 1, True, "/x"), ("a", None, "f", 2, False, "/y"), ("a", datetime(2024, 1, 1), "f", 3, False, "/z"), (None, None, "f", 4, False, None)]
    got = {(r["ip"], r["session_start"]): (r["requests"], r["errors"]) for r in visits.web_sessions(spark.createDataFrame(rows, REQUEST)).collect()}
    assert got == {("a", None): (2, 1), ("a", datetime(2024, 1, 1)): (1, 0), (None, None): (1, 0)}


def _customer_rows(spark, rows):
    """Made-up profiles, of which only name, city and landing vary."""
    full = [("C1", name, None, "c1@example.com", None, city, None, None, "2024-01-01", "true", file, at, "b") for name, city, at, file in rows]
    return spark.createDataFrame(
        full, "customer_id string, first_name string, last_name string, email string, phone string, city string, state string, country string, "
              "signup_date string, is_active string, _source_file string, _ingested_at timestamp, _batch_id string")


def test_history_has_one_period_per_unchanged_profile(spark):
    day = [datetime(2024, 1, d) for d in range(1, 8)]
    rows = [("Ann", "rome", day[0], "f"), (" Ann ", "ROME", day[1], "f"), ("Ann", None, day[2], "f"), ("Ann", None, day[2], "f"),
            ("Ann", "Oslo", day[3], "f1"), ("Ann", "Bonn", day[3], "f2"), ("Ann", "rome", day[4], "f"), ("Ann", "rome", day[5], "f")]
    got = customers.customer_history(_customer_rows(spark, rows)).orderBy("version").collect()
    assert [(r["version"], r["city"], r["valid_from"], r["valid_to"], r["is_current"]) for r in got] == [
        (1, "Rome", day[0], day[2], False), (2, None, day[2], day[3], False), (3, "Bonn", day[3], day[4], False), (4, "Rome", day[4], None, True)
    ]


def test_recall_lists_each_buyer_once(spark):
    people = spark.createDataFrame([(f"C{i}", f"n{i}", None, "1") for i in range(1, 5)], "customer_id string, full_name string, email string, phone string")
    orders = spark.createDataFrame([("O1", "C1", False), ("O2", "C1", False), ("O3", "C2", True), ("O4", "C3", False), ("O5", "C9", False)],
                                   "order_id string, customer_id string, is_cancelled boolean")
    lines = spark.createDataFrame([("O1", "P1"), ("O1", "P2"), ("O2", "P1"), ("O3", "P1"), ("O4", "P3"), ("O5", "P1")], "order_id string, product_id string")
    products = spark.createDataFrame([("P1", "Big BLENDER 2"), ("P2", "blender"), ("P3", r"100%\_x"), ("P4", None)], "product_id string, product_name string")

    def listed(pattern):
        return sorted(r["customer_id"] for r in customers.recall_notice_list(people, orders, lines, products, pattern).collect())

    assert listed("%blender%") == ["C1"] and listed("blender") == ["C1"] and listed("lender") == []
    assert listed(r"%\__") == ["C3"] and listed("%") == ["C1", "C3"]


def test_prices_are_those_in_force_on_the_day_of_the_order(spark):
    prices = spark.createDataFrame(
        [("P1", 5.0, datetime(2024, 1, 10, 9), "b", "f"), ("P1", 6.0, datetime(2024, 1, 10, 23), "b", "f"), ("P1", 9.0, datetime(2024, 2, 1), "b", "f"),
         ("P1", None, datetime(2024, 3, 1), "b", "f"), ("P2", 0.0, datetime(2024, 1, 1), "b", "f")],
        "product_id string, unit_price double, _ingested_at timestamp, _batch_id string, _source_file string")
    days = {"O0": date(2024, 1, 9), "O1": date(2024, 1, 10), "O2": date(2024, 1, 31), "O3": date(2024, 2, 1), "O4": date(2024, 3, 2), "O5": None}
    orders = spark.createDataFrame(list(days.items()), "order_id string, order_date date")
    lines = spark.createDataFrame(
        [(f"{o}-{p}", o, p, 6.0) for o in days for p in ("P1", "P2", "P3")] + [("none", "O1", "P1", None)],
        "item_id string, order_id string, product_id string, unit_price double")
    got = {r["item_id"]: (r["catalogue_price"], r["price_difference"]) for r in assortment.off_catalogue_prices(lines, orders, prices).collect()}
    assert got == {"O3-P1": (9.0, -3.0), **{f"O{i}-P2": (0.0, 6.0) for i in range(5)}}


def test_pairs_of_products_match_a_plain_count(spark):
    rng = random.Random(6)
    baskets = {f"O{n}": {f"P{rng.randrange(30):02d}" for _ in range(rng.choice([1, 2, 5, 60]))} for n in range(60)}
    lines = spark.createDataFrame([(o, p) for o, b in baskets.items() for p in sorted(b) * 2], "order_id string, product_id string")
    orders = spark.createDataFrame([(o, o == "O7") for o in baskets] + [("empty", False)], "order_id string, is_cancelled boolean")
    del baskets["O7"]
    want = {}
    for a, b in itertools.combinations(sorted(set().union(*baskets.values())), 2):
        both = sum(a in x and b in x for x in baskets.values())
        if both:
            na, nb = (sum(p in x for x in baskets.values()) for p in (a, b))
            want[a, b] = (both, na, nb, both * len(baskets) / (na * nb))
    for part in (4, 1000):
        got = {tuple(r)[:2]: tuple(r)[2:] for r in assortment.products_bought_together(lines, orders, part).collect()}
        assert got == want


def test_column_types_hold_for_every_field(spark):
    columns = {
        "whole": ["1", "-2", "+9223372036854775807", ""], "too_big": ["9223372036854775808", "1", "2", None], "padded": ["1", " 2", "3", "4"],
        "number": ["1", "2.5", "1e-3", "NaN"], "truth": ["true", "FALSE", "", ""], "day": ["2024-02-29", "2024-01-01", "", ""],
        "no_day": ["2023-02-29", "2024-01-01", "2024-01-01", ""], "empty": ["", None, "", ""],
    }
    table = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} string" for c in columns))
    got = {r["column_name"]: tuple(r)[1:] for r in profile_columns(table).collect()}
    assert got == {
        "whole": ("integer", 4, 1, 3), "too_big": ("double", 4, 1, 3), "padded": ("string", 4, 0, 4), "number": ("double", 4, 0, 4),
        "truth": ("boolean", 4, 2, 2), "day": ("date", 4, 2, 2), "no_day": ("string", 4, 1, 2), "empty": ("string", 4, 4, 0),
    }
    assert {tuple(r)[1:] for r in profile_columns(table.limit(0)).collect()} == {("string", 0, 0, 0)}


def test_csv_files_are_profiled_together(spark, scratch_dir):
    for name, field in (("a", "1"), ("b", "x")):
        with open(f"{scratch_dir}/{name}.csv", "w") as f:
            f.write(f'id,note\n{field}," padded"\n2,\n')
    got = profile_csv(spark, {"things": scratch_dir}).collect()
    assert {tuple(r) for r in got} == {("things", "id", "string", 4, 0, 3), ("things", "note", "string", 4, 2, 1)}
