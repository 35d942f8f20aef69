"""Vector codes against a plain version of the same rounds."""

import math
import random

from tillroll.llm.vector_codes import encode_vectors, fit_codebooks, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def _plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks with nothing but Python integers."""
    vectors = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    width = len(next(iter(vectors.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            users = {}
            for i in cut:
                users.setdefault(nearest(cut[i][p], book)[1], []).append(cut[i][p])
            for e, used in users.items():
                book[e] = [sum(column) // len(used) for column in zip(*used)]
    found = {i: [nearest(cut[i][p], books[p]) for p in range(parts)] for i in cut}
    return {i: ([e for _, e in f], sum(d for d, _ in f)) for i, f in found.items()}, books


def _codes(vectors, **sizes):
    whole = whole_vectors(vectors)
    books = fit_codebooks(whole, **sizes)
    return {r["vec_id"]: (r["codes"], r["error"]) for r in encode_vectors(whole, books).collect()}, [b.tolist() for b in books]


def test_codes_match_the_plain_version(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-2.5, -0.1, 0.0, 0.1, 0.25]) + rng.randrange(3) for _ in range(8)]) for i in range(90)]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA).repartition(5)
    import numpy as np

    stored = [(i, [float(np.float32(x)) for x in v]) for i, v in rows]
    assert _codes(vectors, parts=4, entries=7, rounds=3) == _plain(stored, 4, 7, 3)


def test_unusable_vectors_are_left_out(spark):
    rows = [
        (1, [0.5, 1.0, 1.5, 2.0], 1), (2, None, 1), (3, [0.5, None, 1.5, 2.0], 1), (4, [0.5, math.nan, 1.5, 2.0], None),
        (5, [0.5, math.inf, 1.5, 2.0], None), (6, [], 1), (7, [1.0], 1), (8, [0.5, 1.0, 1.5, 3e38], None),
    ]
    codes, books = _codes(spark.createDataFrame(rows, SCHEMA))
    assert {i: c for i, (c, _) in codes.items()} == {1: [0, 0, 0, 0], 8: [0, 0, 0, 1]}
    assert books[3] == [[2048], [2**26]]


def test_empty_table(spark):
    assert fit_codebooks(whole_vectors(spark.createDataFrame([], SCHEMA))) == []
