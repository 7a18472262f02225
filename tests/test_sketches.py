import random
from fractions import Fraction

from dnsrare.operators.sketches import approx_quantiles, heavy_hitters


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(11)
    keys = []
    for _ in range(20000):
        x = rnd.random()
        # One key holds a third of the rows; a few more are moderately heavy.
        keys.append("hot" if x < 0.33 else f"k{int(rnd.paretovariate(1.2)) % 5000}")
    df = spark.createDataFrame([(k,) for k in keys], "domain string").repartition(8)
    got = {r["domain"]: r["rows_estimate"] for r in heavy_hitters(df, "domain", share=0.0095, k=2000).collect()}
    total = len(keys)
    exact = {}
    for k in keys:
        exact[k] = exact.get(k, 0) + 1
    for k, n in exact.items():
        if n >= 0.01 * total:
            assert k in got, k
    for k, est in got.items():
        assert exact[k] >= 0.009 * total
        assert abs(est - exact[k]) <= 0.001 * total
    assert heavy_hitters(df.limit(0), "domain", share=0.01).count() == 0


def test_approx_quantiles_rank_error(spark):
    rnd = random.Random(13)
    rows = []
    for _ in range(30000):
        v = 7.0 if rnd.random() < 0.3 else round(rnd.gauss(100, 30), 2)
        rows.append(("f", v, 1000 if rnd.random() < 0.01 else 1))
    df = spark.createDataFrame(rows, "feature string, value double, weight long").repartition(8)
    levels = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]
    cuts = approx_quantiles(df, {"f": levels, "empty": levels})["f"]
    total = sum(w for _, _, w in rows)
    values = {v for _, v, _ in rows}
    for t, c in zip(levels, cuts):
        assert c in values
        at_or_below = sum(w for _, v, w in rows if v <= c)
        below = sum(w for _, v, w in rows if v < c)
        assert Fraction(at_or_below, total) >= Fraction(str(t)) - Fraction(1, 1000)
        assert Fraction(below, total) <= Fraction(str(t)) + Fraction(1, 1000)
    assert cuts == sorted(cuts)
    assert approx_quantiles(df, {"empty": levels})["empty"] == [float("inf")] * 10
