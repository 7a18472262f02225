"""The DNS model: 35 cuts, client topic mixes and word probabilities.

Training appends weighted benign feedback to the clean records, fits the
cuts on that union, turns every row into a word, counts words per client
and fits the topic model on those counts.  The fitted model can be saved
(cuts as a small table, theta and phi as Parquet) and loaded to score later
records without refitting: their words use the stored cuts unchanged.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsrare.config import AnalysisConfig
from dnsrare.operators.corpus import client_word_counts
from dnsrare.operators.feedback import training_records
from dnsrare.operators.lda import TopicModel, fit_lda
from dnsrare.operators.quantiles import cuts_frame
from dnsrare.operators.scoring import score_records
from dnsrare.session import checkpoint_dir, materialize
from dnsrare.operators.words import FEATURE_COLUMNS, FEATURE_LEVELS, add_features, add_words, fit_cuts


@dataclass
class DnsModel:
    cuts: dict[str, list[float]]
    topics: TopicModel
    user_domain: str
    vocabulary_size: int | None = None
    meta: dict = field(default_factory=dict)

    def words(self, rows: DataFrame, popular: DataFrame | None) -> DataFrame:
        """Features, bins and words of any DNS rows, with the model's cuts."""
        return add_words(add_features(rows, popular, self.user_domain), self.cuts)

    def score(self, rows: DataFrame, popular: DataFrame | None,
              keep: tuple[str, ...] = ("id", "ip_dst", "word")) -> DataFrame:
        """Add dns_score to DNS rows: -1 for word_error, 0 for unseen client or word."""
        return score_records(self.words(rows, popular), self.topics, self.vocabulary_size, keep)

    def cuts_table(self, spark: SparkSession) -> DataFrame:
        return cuts_frame(spark, self.cuts)

    def save(self, path: str) -> None:
        """Write cuts, theta and phi under ``path`` (overwriting)."""
        spark = self.topics.theta.sparkSession
        self.cuts_table(spark).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "cuts"))
        self.topics.theta.write.mode("overwrite").parquet(os.path.join(path, "theta"))
        self.topics.phi.write.mode("overwrite").parquet(os.path.join(path, "phi"))
        meta = {"user_domain": self.user_domain, "k": self.topics.k,
                "vocabulary_size": self.vocabulary_size, **self.meta}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode(
            "overwrite").text(os.path.join(path, "meta"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DnsModel":
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
        rows = spark.read.parquet(os.path.join(path, "cuts")).collect()
        cuts: dict[str, list[float]] = {f: [0.0] * len(levels) for f, levels in FEATURE_LEVELS.items()}
        for r in rows:
            cuts[r["feature"]][r["position"]] = float(r["cut"])
        topics = TopicModel(
            theta=spark.read.parquet(os.path.join(path, "theta")),
            phi=spark.read.parquet(os.path.join(path, "phi")),
            k=int(meta["k"]),
        )
        return cls(cuts=cuts, topics=topics, user_domain=meta["user_domain"],
                   vocabulary_size=meta.get("vocabulary_size"))


@dataclass
class WordedCorpus:
    """Training rows turned into words, before any topic model is fitted."""

    cuts: dict[str, list[float]]
    worded: DataFrame        # training rows with features, bins, word, weight, origin

    @cached_property
    def counts(self) -> DataFrame:
        """(ip_dst, word, n), computed when first asked for."""
        return materialize(client_word_counts(self.worded))


@dataclass
class TrainingRun:
    """A fitted model with the worded training rows and their counts."""

    model: DnsModel
    worded: DataFrame        # training rows with features, bins, word, weight, origin
    counts: DataFrame        # (ip_dst, word, n)


def word_corpus(clean: DataFrame, benign: DataFrame | None, popular: DataFrame | None,
                config: AnalysisConfig = AnalysisConfig(), with_records: bool = True) -> WordedCorpus:
    """Fit the cuts on clean records plus weighted benign feedback, and give every row its word.

    Without records, rows keep only the client, the weight and the parts of their
    word.  That is enough for cuts and counts, and far less to hold between the passes.
    """
    checkpoint_dir(clean.sparkSession)
    extra = tuple(c for c in ("id", "index") if c in clean.columns)
    training = training_records(clean, benign, extra)
    features = add_features(training, popular, config.user_domain)
    if not with_records:
        features = features.select(
            "ip_dst", "weight", "top_domain", *FEATURE_COLUMNS.values(), "dns_qry_type", "dns_qry_rcode")
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    cuts = fit_cuts(features)
    return WordedCorpus(cuts=cuts, worded=add_words(features, cuts))


def train_dns_model(clean: DataFrame, benign: DataFrame | None, popular: DataFrame | None,
                    config: AnalysisConfig = AnalysisConfig()) -> TrainingRun:
    """Fit cuts and topics on clean records plus weighted benign feedback."""
    corpus = word_corpus(clean, benign, popular, config)
    counts = corpus.counts
    vocabulary = counts.select("word").distinct().count()
    topics = fit_lda(
        counts.select(F.col("ip_dst").alias("doc"), "word", "n"),
        k=config.topic_count, alpha=config.alpha, beta=config.beta,
        max_iterations=config.max_iterations, seed=config.seed,
    )
    model = DnsModel(cuts=corpus.cuts, topics=topics, user_domain=config.user_domain,
                     vocabulary_size=vocabulary)
    return TrainingRun(model=model, worded=corpus.worded, counts=counts)
