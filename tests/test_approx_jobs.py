"""Approximate jobs against exact answers on real tables."""

from fractions import Fraction

from pyspark.sql import functions as F

from dnsrare import jobs
from dnsrare.operators.domains import domain_split
from dnsrare.operators.feedback import training_records
from dnsrare.operators.words import FEATURE_LEVELS, add_features, feature_values


def test_distinct_clients_within_five_percent(spark, sf001):
    got = {r["index"]: r["clients_estimate"] for r in jobs.approx_distinct_clients_job(spark, sf001).collect()}
    exact = {r["index"]: r["n"] for r in jobs._clean(spark, sf001).groupBy("index").agg(
        F.countDistinct("ip_dst").alias("n")).collect()}
    assert set(got) == set(exact)
    for index, n in exact.items():
        assert abs(got[index] - n) <= 0.05 * n


def test_heavy_domains_bounds(spark, sf001):
    got = {r["domain"]: r["rows_estimate"] for r in jobs.approx_heavy_domains_job(spark, sf001).collect()}
    exact = domain_split(jobs._clean(spark, sf001)).groupBy("domain").count().toPandas()
    total = exact["count"].sum()
    counts = dict(zip(exact["domain"], exact["count"]))
    for domain, n in counts.items():
        if n >= 0.01 * total:
            assert domain in got
    for domain, est in got.items():
        assert counts[domain] >= 0.009 * total
        assert abs(est - counts[domain]) <= 0.001 * total


def test_approx_feature_cuts_rank_error(spark, sf001):
    got = jobs.approx_feature_cuts_job(spark, sf001).toPandas()
    training = training_records(jobs._clean(spark, sf001), jobs._benign(spark, sf001))
    values = feature_values(add_features(training, jobs._popular(spark, sf001), "norvane")).toPandas()
    for feature, levels in FEATURE_LEVELS.items():
        v = values[values["feature"] == feature]
        total = int(v["weight"].sum())
        cuts = got[got["feature"] == feature].sort_values("position")["cut"].tolist()
        assert cuts == sorted(cuts)
        for t, c in zip(levels, cuts):
            if total == 0:
                assert c == float("inf")
                continue
            at_or_below = int(v.loc[v["value"] <= c, "weight"].sum())
            below = int(v.loc[v["value"] < c, "weight"].sum())
            assert c in set(v["value"])
            assert Fraction(at_or_below, total) >= Fraction(str(t)) - Fraction(1, 1000)
            assert Fraction(below, total) <= Fraction(str(t)) + Fraction(1, 1000)
