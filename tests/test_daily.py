"""Models of single days, the choice of the topic count, and fits of many models at once."""

import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from dnsrare.config import AnalysisConfig
from dnsrare.operators import lda
from dnsrare.operators.domains import popular_domains
from dnsrare.plans.daily import cheapest_pairing, client_word_novelty, daily_words, model_stability
from dnsrare.tables import read_table

CONFIG = AnalysisConfig(topic_count=4, max_iterations=3)


def test_cheapest_pairing_equals_trying_all():
    random = np.random.default_rng(3)
    for size in (1, 2, 4, 6):
        for cost in (random.random((size, size)), random.integers(0, 3, (size, size)).astype(float)):
            found = cheapest_pairing(cost)
            assert sorted(found) == list(range(size))
            least = min(cost[range(size), list(p)].sum() for p in itertools.permutations(range(size)))
            assert abs(cost[range(size), found].sum() - least) < 1e-12


def test_days_compared(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    log, popular = read_table(spark, folder, "dns_log"), popular_domains(read_table(spark, folder, "top_domains"))
    worded = daily_words(log, popular, "norvane").cache()
    novelty = client_word_novelty(worded)
    by_client = novelty.groupBy("ip_dst").agg(F.sum("new_words"), F.min_by("novelty", "day")).collect()
    distinct = {r[0]: r[1] for r in worded.filter("word <> 'word_error'").groupBy("ip_dst").agg(F.countDistinct("word")).collect()}
    assert {r[0]: r[1] for r in by_client} == distinct and all(r[2] == 1.0 for r in by_client)
    moved = model_stability(worded, CONFIG).collect()
    assert moved and all(0 <= r.distance <= 2 for r in moved)
    # A second day that repeats the first has an equal fit.
    first = worded.filter(F.col("day") == worded.agg(F.min("day")).first()[0])
    again = first.unionByName(first.withColumn("day", F.col("day") + 1))
    same = model_stability(again, CONFIG).collect()
    assert same and max(r.distance for r in same) < 1e-9


def test_models_beyond_the_word_budget_are_fitted_in_groups(spark, monkeypatch):
    corpus = spark.createDataFrame(
        [(f"{m}|d{d}", f"{m}|w{(d * m + i) % 5}", 1 + i) for m in range(1, 5) for d in range(4) for i in range(3)],
        "doc string, word string, n int")

    def fit():
        model = lda.fit_lda(corpus, k=2, max_iterations=3, model_sep="|")
        return {(kind, r[0]): r[1] for kind, table in (("doc", model.theta), ("word", model.phi)) for r in table.collect()}

    together = fit()
    for words in (7, 2):  # one model in each group; no model within the budget
        monkeypatch.setattr(lda, "WORD_SIDE_MAX_BYTES", words * 16)
        apart = fit()
        assert together.keys() == apart.keys()
        assert all(np.allclose(together[key], apart[key]) for key in together)
