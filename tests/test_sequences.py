import random
from datetime import date

from pyspark.sql import functions as F

from tillroll.operators.sequences import steps_to_next_greater
from tillroll.plans.orders import complement_quantity_pairs, first_spend_crossing, first_unique_product


def _steps_brute(values):
    out = []
    for i, v in enumerate(values):
        nxt = next((j for j in range(i + 1, len(values)) if values[j] > v), None)
        out.append(0 if nxt is None else nxt - i)
    return out


def _steps(spark, series):
    rows = [(g, i, float(v)) for g, values in series.items() for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, i long, v double")
    got = steps_to_next_greater(df, ["g"], ["i"], "v").collect()
    return {g: [r["steps"] for r in sorted((r for r in got if r["g"] == g), key=lambda r: r["i"])] for g in series}


def test_steps_to_next_greater_examples(spark):
    got = _steps(spark, {"a": [70, 70, 70, 80], "b": [9, 7, 5, 3], "c": [5]})
    assert got == {"a": [3, 2, 1, 0], "b": [0, 0, 0, 0], "c": [0]}


def test_steps_to_next_greater_matches_brute_force(spark):
    rnd = random.Random(11)
    series = {f"k{n}": [rnd.randint(0, 9) for _ in range(rnd.randint(1, 60))] for n in range(6)}
    series["hot"] = [rnd.randint(0, 20) for _ in range(300)]
    want = {g: _steps_brute(v) for g, v in series.items()}
    assert _steps(spark, series) == want
    # Many small partitions: the hot group spans most of them.
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.enabled": "false"}
    kept = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert _steps(spark, series) == want
        falling = {"hot": [*range(200, 0, -1), 150, 500], "next": [3, 2, 4]}
        assert _steps(spark, falling) == {g: _steps_brute(v) for g, v in falling.items()}
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    # Tiny Arrow batches, so groups span batches inside a partition.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert _steps(spark, series) == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def _pairs_brute(qs, target):
    for j in range(len(qs)):
        partners = [i for i in range(j) if qs[i] + qs[j] == target]
        if partners:
            return max(partners), j
    return None


def test_complement_pairs_match_brute_force(spark):
    rnd = random.Random(5)
    orders = {"O1": [3, 3], "O2": [1, 2], "O3": [2, 4, 4, 2]}
    orders.update({f"R{n}": [rnd.randint(-1, 7) for _ in range(rnd.randint(1, 25))] for n in range(8)})
    rows = [(f"{o}-{i:03d}", o, q) for o, qs in orders.items() for i, q in enumerate(qs)]
    lines = spark.createDataFrame(rows, "item_id string, order_id string, quantity int")
    got = {r["order_id"]: (r["first_pos"], r["second_pos"]) for r in complement_quantity_pairs(lines, 6).collect()}
    want = {o: p for o, qs in orders.items() if (p := _pairs_brute(qs, 6)) is not None}
    assert got == want
    assert got["O1"] == (0, 1)


def _orders(spark, rows):
    return spark.createDataFrame(
        [(o, c, d, a, False) for o, c, d, a in rows],
        "order_id string, customer_id string, order_date date, total_amount double, is_cancelled boolean",
    )


def test_first_spend_crossing_is_strictly_above_the_limit(spark):
    o = _orders(spark, [("O1", "C1", date(2024, 1, 1), 600.0), ("O2", "C1", date(2024, 1, 2), 400.0),
                        ("O3", "C1", date(2024, 1, 3), 0.01), ("O4", "C2", date(2024, 1, 1), 999.0), ("O5", "C2", date(2024, 1, 2), None)])
    got = first_spend_crossing(o, 1000).collect()
    assert [(r["customer_id"], r["order_id"], r["running_total"], r["orders_needed"]) for r in got] == [("C1", "O3", 1000.01, 3)]


def test_first_unique_product_follows_first_seen_order(spark):
    # Letters of "stress" as products bought in order: the first unique one is "t".
    word = "stress"
    o = _orders(spark, [(f"O{i}", "C1", date(2024, 1, 1 + i), 1.0) for i in range(len(word))])
    lines = spark.createDataFrame([(f"I{i}", f"O{i}", ch) for i, ch in enumerate(word)], "item_id string, order_id string, product_id string")
    assert first_unique_product(lines, o).first()["product_id"] == "t"
    o2 = _orders(spark, [(f"O{i}", "C2", date(2024, 1, 1 + i), 1.0) for i in range(4)])
    lines2 = spark.createDataFrame([(f"I{i}", f"O{i}", ch) for i, ch in enumerate("aabb")], "item_id string, order_id string, product_id string")
    row = first_unique_product(lines2, o2).first()
    assert row["customer_id"] == "C2" and row["product_id"] is None
