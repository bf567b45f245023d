"""Exact per-group percentiles against a brute-force computation, and the sketch's rank bound."""

import math
import random

import pytest

from meteolake.operators.percentiles import approx_group_percentiles, exact_group_percentiles

MEASURES = {"a": "x", "b": "y"}


def _rows(seed: int, n: int = 20000):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds about a third of all rows.
        g = "hot" if rng.random() < 0.34 else f"g{rng.randrange(6)}"
        m = rng.randrange(1, 3)
        x = rng.choice([0.0, 0.0, 0.0, rng.random(), rng.gauss(5, 2), None, float("nan")])
        y = float(rng.randrange(8)) if rng.random() < 0.9 else None
        rows.append((g, m, x, y))
    rows.append(("single", 1, 3.5, None))
    rows.append(("empty", 1, None, float("nan")))
    return rows


def _brute(rows, pct):
    groups = {}
    for g, m, x, y in rows:
        groups.setdefault((g, m), {"a": [], "b": []})
        for k, v in (("a", x), ("b", y)):
            if v is not None and not math.isnan(v):
                groups[(g, m)][k].append(v)
    out = {}
    for key, vals in groups.items():
        for k, vs in vals.items():
            vs = sorted(vs)
            n = len(vs)
            out[(key, k)] = vs[(n * pct + 99) // 100 - 1] if n else None
    return out


@pytest.mark.parametrize("seed,accuracy", [(1, 50), (2, 200), (3, 10_000), (6, 40)])
def test_exact_matches_brute_force(spark, seed, accuracy):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "g string, m int, x double, y double").repartition(7)
    got = {(r.g, r.m): r for r in exact_group_percentiles(
        df, ["g", "m"], MEASURES, (5, 50, 95), accuracy).collect()}
    for pct in (5, 50, 95):
        want = _brute(rows, pct)
        for (key, k), v in want.items():
            assert getattr(got[key], f"{k}_p{pct}") == v, (key, k, pct)


def test_extreme_percents_and_single_values(spark):
    rows = [("a", 1, float(i), 1.0) for i in range(300)] + [("b", 1, 7.0, None)]
    df = spark.createDataFrame(rows, "g string, m int, x double, y double")
    got = {r.g: r for r in exact_group_percentiles(df, ["g", "m"], MEASURES, (1, 100), 100).collect()}
    assert (got["a"].a_p1, got["a"].a_p100, got["a"].b_p1, got["a"].b_p100) == (2.0, 299.0, 1.0, 1.0)
    assert (got["b"].a_p1, got["b"].a_p100, got["b"].b_p1) == (7.0, 7.0, None)


def test_exact_independent_of_partitioning(spark):
    rows = _rows(4, 5000)
    df = spark.createDataFrame(rows, "g string, m int, x double, y double")
    a = sorted(tuple(r) for r in exact_group_percentiles(df.repartition(1), ["g", "m"], MEASURES, accuracy=40).collect())
    b = sorted(tuple(r) for r in exact_group_percentiles(df.repartition(13), ["g", "m"], MEASURES, accuracy=40).collect())
    assert a == b


def test_sketch_within_rank_bound(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "g string, m int, x double, y double")
    got = {(r.g, r.m): r for r in approx_group_percentiles(df, ["g", "m"], MEASURES, (5, 95), 250).collect()}
    for pct in (5, 95):
        want = _brute(rows, pct)
        for (key, k), exact in want.items():
            value = getattr(got[key], f"{k}_p{pct}")
            if exact is None:
                assert value is None
                continue
            vals = sorted(v for g, m, x, y in rows if (g, m) == key
                          for v in ([x] if k == "a" else [y]) if v is not None and not math.isnan(v))
            n, target = len(vals), (len(vals) * pct + 99) // 100
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= math.ceil(n / 250), (key, k, pct)
