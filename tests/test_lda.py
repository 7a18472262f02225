import hashlib

import numpy as np
import pytest
from pyspark.sql import DataFrame

from dnsrare.operators import lda as L


def brute_force_em(triples, k, alpha, beta, iterations, seed):
    """Dense numpy EM with the same hashed start, for comparison."""
    docs = sorted({d for d, _, _ in triples})
    words = sorted({w for _, w, _ in triples})
    di = {d: i for i, d in enumerate(docs)}
    wi = {w: i for i, w in enumerate(words)}
    n = np.array([c for _, _, c in triples], dtype=float)
    dd = np.array([di[d] for d, _, _ in triples])
    ww = np.array([wi[w] for _, w, _ in triples])
    g = np.array([[1 + int(hashlib.md5(f"{seed}|{d}|{w}|{t}".encode()).hexdigest()[:8], 16) % 1000
                   for t in range(k)] for d, w, _ in triples], dtype=float)
    g /= g.sum(1, keepdims=True)

    def counts(g):
        c = g * n[:, None]
        ndk = np.zeros((len(docs), k))
        nwk = np.zeros((len(words), k))
        np.add.at(ndk, dd, c)
        np.add.at(nwk, ww, c)
        return ndk, nwk

    ndk, nwk = counts(g)
    v = len(words)
    for _ in range(iterations):
        nk = nwk.sum(0)
        r = (nwk[ww] + beta - 1) * (ndk[dd] + alpha - 1) / (nk + v * (beta - 1))
        g = r / r.sum(1, keepdims=True)
        ndk, nwk = counts(g)
    theta = ndk / ndk.sum(1, keepdims=True)
    phi = nwk / nwk.sum(0)
    return ({d: theta[i] for d, i in di.items()}, {w: phi[i] for w, i in wi.items()})


@pytest.fixture(scope="module")
def corpus():
    rnd = np.random.default_rng(5)
    triples = set()
    for d in range(12):
        for w in rnd.choice(40, size=rnd.integers(3, 15), replace=False):
            triples.add((f"10.0.0.{d}", f"w{w}", int(rnd.integers(1, 20))))
    # A document with a heavily weighted word, as benign feedback makes.
    triples.add(("10.0.0.99", "w1", 1000))
    return sorted(triples)


@pytest.mark.parametrize("strategy", ["broadcast", "joins"])
def test_em_matches_dense_reference(spark, corpus, strategy, monkeypatch):
    if strategy == "joins":
        monkeypatch.setattr(L, "WORD_SIDE_MAX_BYTES", 0)
    df = spark.createDataFrame(corpus, "doc string, word string, n long")
    model = L.fit_lda(df, k=3, alpha=1.02, beta=1.001, max_iterations=6, seed="0")
    theta, phi = brute_force_em(corpus, 3, 1.02, 1.001, 6, "0")
    got_theta = {r["doc"]: r["probs"] for r in model.theta.collect()}
    got_phi = {r["word"]: r["probs"] for r in model.phi.collect()}
    assert set(got_theta) == set(theta) and set(got_phi) == set(phi)
    for d, p in theta.items():
        assert np.allclose(got_theta[d], p, atol=1e-10)
    for w, p in phi.items():
        assert np.allclose(got_phi[w], p, atol=1e-10)
    assert np.allclose([sum(p) for p in got_theta.values()], 1.0)
    assert np.allclose(np.array(list(got_phi.values())).sum(0), 1.0)


def test_em_needs_concentrations_above_one(spark):
    df = spark.createDataFrame([("a", "w", 1)], "doc string, word string, n long")
    with pytest.raises(ValueError):
        L.fit_lda(df, k=2, alpha=1.0)


@pytest.mark.parametrize("docs, words", [(6, 40), (40, 6)])
def test_em_spread_over_blocks_keeps_counts_off_the_driver(spark, docs, words, monkeypatch):
    """Several blocks and owners, partitioned by words or by documents, equal the dense fit."""
    rnd = np.random.default_rng(7)
    triples = [(f"d{d}", f"w{w}", int(rnd.integers(1, 9))) for d in range(docs) for w in range(words) if (d * w) % 3]
    monkeypatch.setattr(L, "WORD_SIDE_MAX_BYTES", 100)
    monkeypatch.setattr(DataFrame, "toPandas", lambda self: pytest.fail("counts sent to the driver"))
    model = L.fit_lda(spark.createDataFrame(triples, "doc string, word string, n long"), k=3, max_iterations=12, partitions=5)
    for table, expected in zip((model.theta, model.phi), brute_force_em(triples, 3, 1.02, 1.001, 12, "0")):
        got = dict(map(tuple, table.collect()))
        assert got.keys() == expected.keys()
        assert all(np.allclose(got[name], expected[name], atol=1e-10) for name in expected)


def test_many_small_models_equal_their_own_fits_without_the_driver(spark, monkeypatch):
    rnd = np.random.default_rng(11)
    models = {m: [(f"d{d}", f"w{w}", int(rnd.integers(1, 9))) for d in range(4) for w in range(m + 3) if (d + w) % 3]
              for m in range(1, 6)}
    rows = [(f"{m}|{d}", f"{m}|{w}", n) for m, triples in models.items() for d, w, n in triples]
    monkeypatch.setattr(DataFrame, "toPandas", lambda self: pytest.fail("counts sent to the driver"))
    joint = L.fit_lda(spark.createDataFrame(rows, "doc string, word string, n long"), k=3, max_iterations=8, model_sep="|")
    for table, side in ((joint.theta, 0), (joint.phi, 1)):
        got = dict(map(tuple, table.collect()))
        expected = {f"{m}|{name}": probs for m, triples in models.items()
                    for name, probs in brute_force_em(triples, 3, 1.02, 1.001, 8, "0")[side].items()}
        assert got.keys() == expected.keys()
        assert all(np.allclose(got[name], expected[name], atol=1e-10) for name in expected)
