"""Order statistics and as-of joins against plain loops, with ties, nulls and one busy key."""

import bisect
import random

import pytest
from pyspark.sql import functions as F

from quotewise.operators import selection
from quotewise.operators.asof import asof_join


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_values_at_ranks_equal_sorted_lists(spark, monkeypatch, accuracy):
    monkeypatch.setattr(selection, "ACCURACY", accuracy)
    monkeypatch.setattr(selection, "REACH", 2 / accuracy)
    monkeypatch.setattr(selection, "SMALL_GROUP", 10 * accuracy)
    rng = random.Random(1)
    groups = {"busy": [rng.choice([0.0, rng.random(), rng.random() ** 9 * 1e9]) for _ in range(5000)], "ties": [3.0] * 700,
              "one": [5.0], "two": [2.0, 1.0], "none": [None], None: [1.0, 4.0, None]}
    rows = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k string, v double").repartition(5)
    ranks = {"low": (0.0, lambda n: F.lit(1)), "mid": (0.5, lambda n: F.ceil(n / 2)), "top": (1.0, lambda n: n), "out": (1.0, lambda n: n + 1)}
    found = {r.k: r for r in selection.values_at_ranks(rows.where("k is not null"), ["k"], "v", ranks).collect()}
    assert set(found) == {"busy", "ties", "one", "two"}
    for key, row in found.items():
        held = sorted(groups[key])
        assert (row.n, row.low, row.mid, row.top, row.out) == (len(held), held[0], held[-(-len(held) // 2) - 1], held[-1], None)


def test_asof_join_equals_brute_force(spark):
    rng = random.Random(2)
    keys = ["busy"] * 8 + ["a", "b", None]
    trades = [(i, rng.choice(keys), rng.choice([None, *range(300)])) for i in range(900)]
    quotes = [(rng.choice(keys[:-2] + [None]), rng.choice([None, *range(5, 300)]), float(rng.randint(1, 3)), float(rng.randint(1, 3)))
              for _ in range(200)]
    by_key = {}
    for key, at, sell, buy in quotes:
        if key is not None and at is not None:
            by_key.setdefault(key, []).append((at, sell, buy))
    expected = set()
    for i, key, at in trades:
        held = sorted(by_key.get(key, []))
        place = bisect.bisect_right(held, (at, 99.0, 99.0)) if at is not None else 0
        expected.add((i, key, at, *(held[place - 1][1:] if place else (None, None))))
    left = spark.createDataFrame(trades, "id long, k string, t long").repartition(4)
    right = spark.createDataFrame(quotes, "k string, t long, sell double, buy double").repartition(3)
    assert {tuple(r) for r in asof_join(left, right, "k", "t", ["sell", "buy"]).collect()} == expected
    assert {r.sell for r in asof_join(left, right.limit(0), "k", "t", ["sell", "buy"]).collect()} == {None}
    assert asof_join(left.limit(0), right, "k", "t", ["sell", "buy"]).count() == 0
