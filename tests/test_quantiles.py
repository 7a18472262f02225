import random
from fractions import Fraction

import numpy as np
import pytest

from dnsrare.functions.bins import bin_of
from dnsrare.operators.quantiles import ecdf, level_quantiles, quantiles

INF = float("inf")


def brute_quantile(values, weights, t):
    total = sum(weights)
    if total == 0:
        return INF
    pairs = sorted(zip(values, weights))
    cum = 0
    distinct = sorted(set(values))
    for v in distinct:
        cum = sum(w for x, w in pairs if x <= v)
        if Fraction(cum, total) >= Fraction(str(t)):
            return v
    return INF


@pytest.mark.parametrize("sample,cuts", [
    (list(range(1, 11)), [2, 4, 6, 8, 10]),
    ([1, 1, 1, 1, 5], [1, 1, 1, 1, 5]),
    ([], [INF] * 5),
])
def test_quintile_cases(spark, sample, cuts):
    df = spark.createDataFrame([(float(x),) for x in sample], "v double")
    assert quantiles(df, "v", [0.2, 0.4, 0.6, 0.8, 1.0])[""] == [float(c) for c in cuts]


def test_bins(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (2.5,), (10.0,), (11.0,), (None,)], "v double")
    got = [r[0] for r in df.select(bin_of("v", [2, 4, 6, 8, 10])).collect()]
    assert got == [0, 0, 1, 4, -1, None]
    repeated = [r[0] for r in df.select(bin_of("v", [1, 1, 1, 1, 5])).collect()]
    assert repeated[:2] == [0, 4]
    empty = [r[0] for r in df.select(bin_of("v", [INF] * 5)).collect()]
    assert empty[:5] == [0, 0, 0, 0, 0]


def test_weighted_quantiles_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for g in ("a", "b", "c"):
        for _ in range(300):
            # A hot value holding a third of the rows, plus a spread of others.
            v = 42.0 if rnd.random() < 0.33 else float(rnd.randint(0, 500))
            rows.append((g, v, rnd.choice([1, 1, 1, 1000])))
    rows.append(("d", None, 1))
    df = spark.createDataFrame(rows, "g string, v double, w long")
    levels = [0.001, 0.1, 0.25, 0.3, 0.5, 0.7, 0.9, 0.999, 1.0]
    got = quantiles(df, "v", levels, weight_col="w", group_col="g", groups=["a", "b", "c", "d"])
    for g in ("a", "b", "c", "d"):
        vals = [v for gg, v, _ in rows if gg == g and v is not None]
        ws = [w for gg, v, w in rows if gg == g and v is not None]
        assert got[g] == [brute_quantile(vals, ws, t) for t in levels], g


def test_ecdf_law(spark):
    rnd = random.Random(3)
    df = spark.createDataFrame([(float(rnd.randint(0, 50)),) for _ in range(2000)], "v double")
    out = sorted((r["value"], r["rows"], r["ecdf"]) for r in ecdf(df, "v").collect())
    assert sum(r[1] for r in out) == 2000
    assert all(a[2] < b[2] for a, b in zip(out, out[1:]))
    assert out[-1][2] == 1.0


def test_quantiles_of_many_values_are_exact_whatever_the_sketch_says(spark):
    rnd = random.Random(5)
    rows = [(rnd.gauss(0, 1), 1000 if i % 500 == 0 else 1) for i in range(20_000)]
    df = spark.createDataFrame(rows, "v double, w long")
    levels = [0.01, 0.3, 0.5, 0.9, 1.0]
    pairs, total = sorted(rows), sum(w for _, w in rows)
    sums = np.cumsum([w for _, w in pairs]).tolist()
    want = [next(v for (v, _), cum in zip(pairs, sums) if Fraction(cum, total) >= Fraction(str(t))) for t in levels]
    assert quantiles(df, "v", levels, weight_col="w")[""] == want
    # A sketch that places every level far too low, so that all brackets miss.
    wrong = {"": (np.linspace(-4, -3, 100), np.linspace(0.01, 1, 100))}
    assert level_quantiles(df, {"": levels}, "v", "w", shares=wrong)[""] == want
