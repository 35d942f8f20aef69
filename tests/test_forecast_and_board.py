"""The demand forecast and the live order board over small made-up tables."""

import os
import random
from datetime import date, timedelta

import pytest

from tillroll.plans.assortment import demand_forecast


def test_forecast_equals_going_through_every_week(spark):
    rng, start = random.Random(2), date(2024, 9, 2)
    sales = [(f"O{i}", rng.choice("ABC"), rng.choice([None, -1, 2, 9]), start + timedelta(days=rng.randrange(150))) for i in range(60)]
    sales += [("X1", "D", 3, date(2024, 12, 29)), ("X2", "E", 3, date(2024, 12, 30)), ("X3", "F", 5, start)]
    lines = spark.createDataFrame([s[:3] for s in sales], "order_id string, product_id string, quantity int")
    orders = spark.createDataFrame([(s[0], s[3], s[0] == "O7") for s in sales], "order_id string, order_date date, is_cancelled boolean")
    weeks = [start + timedelta(days=7 * n) for n in range(17)]  # the last one ends on 29 December
    want = {}
    for product in "ABCDEF":
        sold = [s for s in sales if s[1] == product and s[0] != "O7" and s[3] < date(2024, 12, 30)]
        units = [sum(s[2] or 0 for s in sold if w <= s[3] < w + timedelta(days=7)) for w in weeks]
        first = min(((s[3] - start).days // 7 for s in sold), default=None)
        if first is None:
            continue
        level, errors = units[first], []
        for u in units[first + 1 :]:
            errors.append(abs(u - level))
            level = 0.2 * u + 0.8 * level
        want[product] = (weeks[first], 17 - first, 4 * level, sum(errors) / len(errors) if errors else None)
    got = {r[0]: tuple(r[1:]) for r in demand_forecast(lines, orders, date(2025, 1, 1)).collect()}
    assert got.keys() == want.keys() and "E" not in got
    for product, row in want.items():
        assert got[product][:2] == row[:2] and got[product][2:] == pytest.approx(row[2:])


ROWS = [
    ("f1", "O1", "2024-01-01", "pending", 10.0, 1), ("f1", "O2", "2024-01-01", None, None, 1), ("f1", None, "bad", "pending", 1.0, 1),
    ("f2", "O1", "2024-01-02", " Shipped", 12.5, 2), ("f2", "O1", "2024-01-02", " Shipped", 12.5, 2),
    ("f3", "O1", "2024-01-02", "delivered", 12.5, 3), ("f3", "O2", "2024-01-01", "cancelled", 4.0, 3), ("f3", None, "bad", "shipped", 2.0, 3),
]
BOARD = [("2024-01-01", "cancelled", 1, 4.0), ("2024-01-02", "delivered", 1, 12.5), ("None", "shipped", 1, 2.0)]


def _shown(table):
    return sorted((str(r[0]), str(r[1]), *r[2:]) for r in table.collect())
