import json
import os
from datetime import date, datetime, timezone
from tillroll.plans.api import top_word_per_user
from tillroll.plans.fetch import fetch_by_key
from tillroll.plans.gold import amount_outliers, customer_lifetime, flag_categories
from tillroll.plans.landing import land_weather_envelope
from tillroll.plans.orders import approx_daily_unique_visitors, product_word_counts
from tillroll.plans.silver import silver_stores, silver_weather


def test_weather_feeds_keep_the_latest_reading_per_city(spark):
    responses = spark.createDataFrame(
        [("r1", "success", "Feed", "2023-02-28T17:00:00Z",
          [("east harbor ", "VT", "2023-02-27", 5.0, 50.0, " Sunny "), ("Stonemont", "KP", "yesterday", 1.0, None, None)], "f1"),
         ("r2", "error", "Feed", "2023-03-01T00:00:00Z", None, "f2")],
        "response_id string, status string, source string, fetched_at string, "
        "data array<struct<city:string,state:string,date:string,temp_c:double,humidity_pct:double,condition:string>>, _source_file string")
    envelope = land_weather_envelope(responses)
    assert envelope.count() == 2
    live = spark.createDataFrame([("EAST HARBOR", 9.0, 40.0, 12.0, 3, datetime(2023, 2, 27, tzinfo=timezone.utc))],
                                 "city string, temp_c double, humidity_pct double, wind_kmh double, weather_code int, fetched_at timestamp")
    got = {r["city"]: r for r in silver_weather(envelope, live).collect()}
    assert got["East Harbor"]["feed"] == "live" and got["East Harbor"]["temp_c"] == 9.0
    assert got["Stonemont"]["reading_time"] == datetime(2023, 2, 28, 17, 0)


def test_stores_type_only_dotted_numbers(spark):
    t = datetime(2024, 1, 1)
    stores = spark.createDataFrame(
        [("S1", " Main ", "south bluff", "ob", " -31.2964 ", "12,5", "2019-05-13", "f", t, "b"),
         ("S1", "Old", "x", "y", "1", "2", "bad", "f", datetime(2023, 1, 1), "b"), ("S2", "N", "c", "s", "N/A", "", None, "f", t, "b")],
        "store_id string, store_name string, city string, state string, lat string, lon string, opened_date string, "
        "_source_file string, _ingested_at timestamp, _batch_id string")
    got = {r["store_id"]: r for r in silver_stores(stores).collect()}
    assert (got["S1"]["store_name"], got["S1"]["city"], got["S1"]["state"], got["S1"]["lat"], got["S1"]["lon"]) == (
        "Main", "South Bluff", "OB", -31.2964, None)
    assert got["S1"]["opened_date"] == date(2019, 5, 13) and got["S2"]["lat"] is None


def test_fetch_retries_then_dead_letters(spark):
    requests = spark.createDataFrame([("ok",), ("flaky",), ("gone",), ("down",)], "key string")
    answers = {"ok": [200], "flaky": [429, 503, 200], "gone": [404], "down": [500, 500, 500, 500, 500]}

    def client(request, attempt):
        status = answers[request["key"]][attempt - 1]
        return status, "{}" if status == 200 else None, None if status == 200 else f"HTTP {status}"

    # Backoff waits are skipped; the client runs in the Python workers.
    got = {r["key"]: (r["outcome"], r["attempts"], r["error_type"])
           for r in fetch_by_key(requests, client, ["key"], sleep=lambda seconds: None).collect()}
    assert got == {"ok": ("ok", 1, None), "flaky": ("ok", 3, None), "gone": ("dead_letter", 1, "client_error"),
                   "down": ("dead_letter", 4, "server_error")}


def test_outliers_are_above_mean_plus_k_sample_deviations(spark):
    amounts = [10.0] * 20 + [1000.0]
    orders = spark.createDataFrame([(f"O{i}", "C", a, False) for i, a in enumerate(amounts)],
                                   "order_id string, customer_id string, total_amount double, is_cancelled boolean")
    import statistics

    threshold = statistics.mean(amounts) + 3 * statistics.stdev(amounts)
    got = amount_outliers(orders).collect()
    assert [r["order_id"] for r in got] == ["O20"] and abs(got[0]["threshold"] - threshold) < 1e-9


def test_flag_categories_lists_flags_in_order(spark):
    lines = spark.createDataFrame([("I1", "O1", "P1", 10.0), ("I2", "O2", "P2", 100.0), ("I3", "O3", "P2", 100.0), ("I4", "O4", "P2", 100.0)],
                                  "item_id string, order_id string, product_id string, line_total double")
    orders = spark.createDataFrame([("O1", True), ("O2", True), ("O3", True), ("O4", False)], "order_id string, is_cancelled boolean")
    products = spark.createDataFrame([("P1", "TOYS"), ("P2", "GAMES")], "product_id string, category string")
    got = {r["category"]: r["flags"] for r in flag_categories(lines, orders, products).collect()}
    assert got == {"TOYS": "few orders, low avg", "GAMES": "high cancels"}


def test_customer_lifetime_months(spark):
    orders = spark.createDataFrame(
        [("O1", "C1", date(2023, 1, 31), 1.0), ("O2", "C1", date(2023, 2, 28), 2.0), ("O3", "C2", date(2023, 1, 10), 1.0), ("O4", "C2", date(2023, 3, 20), 1.0)],
        "order_id string, customer_id string, order_date date, total_amount double")
    got = {r["customer_id"]: (r["tenure_days"], r["tenure_months"]) for r in customer_lifetime(orders).collect()}
    assert got == {"C1": (28, 1.0), "C2": (69, 2.32)}


def test_word_counts_and_top_words(spark):
    products = spark.createDataFrame([("P1", "Halo  Headset 12"), ("P2", "halo blender")], "product_id string, product_name string")
    got = {r["word"]: (r["occurrences"], r["products"]) for r in product_word_counts(products).collect()}
    assert got == {"halo": (2, 2), "headset": (1, 1), "12": (1, 1), "blender": (1, 1)}
    posts = spark.createDataFrame([(1, 7, "b a"), (2, 7, "A b"), (3, 8, None)], "request_id long, user_id long, title string")
    assert [(r["user_id"], r["top_word"], r["count"]) for r in top_word_per_user(posts).collect()] == [(7, "b", 2)]


def test_approx_visitors_are_within_five_percent(spark):
    rows = [(f"10.0.{i // 250}.{i % 250}", datetime(2024, 1, 1 + i % 2, 12)) for i in range(4000)]
    web = spark.createDataFrame(rows, "ip string, event_time timestamp")
    for r in approx_daily_unique_visitors(web).collect():
        exact = len({ip for ip, t in rows if t.date() == r["day"]})
        assert abs(r["approx_visitors"] - exact) <= 0.05 * exact


def test_read_matching_selects_files_by_suffix(spark, scratch_dir):
    from tillroll.plans.landing import read_matching

    for name, body in (("a.log", "x\ny\n"), ("b.txt", "z\n"), ("c.log", "w\n")):
        with open(os.path.join(scratch_dir, name), "w") as fh:
            fh.write(body)
    got = sorted((r["_source_file"], r["line"]) for r in read_matching(spark, scratch_dir, "*.log").collect())
    assert got == [("a.log", "x"), ("a.log", "y"), ("c.log", "w")]


def test_read_lines_numbers_lines_before_dropping_blanks(spark, scratch_dir):
    from tillroll.plans.landing import read_lines

    body = "".join(f"line {i}\n" if i % 7 else "\n" for i in range(1, 3001))
    path = os.path.join(scratch_dir, "big.log")
    with open(path, "w") as fh:
        fh.write(body)
    with open(os.path.join(scratch_dir, "small.log"), "w") as fh:
        fh.write("a\n\nb\n")
    # Small splits so that one file is read by several tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_lines(spark, scratch_dir, numbered=True).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    big = [(r["line_num"], r["line"]) for r in got if r["_source_file"].endswith("big.log")]
    assert sorted(big) == [(i, f"line {i}") for i in range(1, 3001) if i % 7]
    small = sorted((r["line_num"], r["line"]) for r in got if r["_source_file"].endswith("small.log"))
    assert small == [(1, "a"), (3, "b")]


def test_fetch_keeps_each_partition_to_its_share_of_the_rate(spark):
    import time

    requests = spark.createDataFrame([(f"k{i}",) for i in range(4)], "key string").coalesce(1)
    calls = fetch_by_key(requests, lambda request, attempt: (200, "{}", None), ["key"], calls_per_second=10.0)
    started = time.monotonic()
    rows = calls.collect()
    # One partition at 10 calls per second: four calls span at least 0.3 s.
    assert len(rows) == 4 and all(r["outcome"] == "ok" for r in rows)
    assert time.monotonic() - started >= 0.3
