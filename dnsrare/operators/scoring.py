"""Scoring: the probability of a (client, word) pair under the fitted topics.

score(ip, word) = min(1, sum over k of theta[ip, k] * phi[word, k]).
'word_error' scores -1 whatever the client; a client or word the fit never
saw scores 0.

Records are scored through their distinct (client, word) pairs: the pairs
are few compared with the records, hot clients collapse in the distinct
step, and the records then meet the pair scores in one equi-join that is a
broadcast when the measured pair count allows (records never move) and
otherwise a shuffle join that adaptive execution splits where a key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrare.operators.joins import broadcast_if_small
from dnsrare.operators.lda import TopicModel, topic_product
from dnsrare.schema import CORRUPT_SCORE, WORD_ERROR

# Bytes of one scored pair row, for the broadcast size check.
_PAIR_ROW_BYTES = 96


def score_pairs(pairs: DataFrame, model: TopicModel, vocabulary_size: int | None = None) -> DataFrame:
    """(ip_dst, word, score) for the given distinct pairs."""
    theta = model.theta.select(F.col("doc").alias("ip_dst"), F.col("probs").alias("topic_mix"))
    phi = model.phi.select("word", F.col("probs").alias("topic_probs"))
    if vocabulary_size is None:
        vocabulary_size = phi.count()
    phi = broadcast_if_small(phi, vocabulary_size, 48 + 8 * model.k)
    joined = pairs.join(theta, "ip_dst", "left").join(phi, "word", "left")
    score = (
        F.when(F.col("word") == WORD_ERROR, F.lit(CORRUPT_SCORE))
        .when(F.col("topic_mix").isNull() | F.col("topic_probs").isNull(), F.lit(0.0))
        .otherwise(topic_product())
    )
    return joined.select("ip_dst", "word", score.alias("score"))


def score_records(worded: DataFrame, model: TopicModel, vocabulary_size: int | None = None,
                  keep: tuple[str, ...] = ("id", "ip_dst", "word")) -> DataFrame:
    """Add dns_score to records that carry ip_dst and word."""
    pairs = (
        worded.filter((F.col("word") != WORD_ERROR) & F.col("ip_dst").isNotNull())
        .select("ip_dst", "word").distinct()
    )
    scored_pairs = score_pairs(pairs, model, vocabulary_size).persist()
    pair_count = scored_pairs.count()
    scored_pairs = broadcast_if_small(scored_pairs, pair_count, _PAIR_ROW_BYTES)
    out = worded.join(scored_pairs, ["ip_dst", "word"], "left")
    dns_score = (
        F.when(F.col("word") == WORD_ERROR, F.lit(CORRUPT_SCORE))
        .otherwise(F.coalesce(F.col("score"), F.lit(0.0)))
    )
    return out.select(*keep, dns_score.alias("dns_score"))


def score_threshold(scored: DataFrame, threshold: float | None = 1.0) -> DataFrame:
    """Keep -1 < dns_score <= threshold; None keeps every row (corrupt ones too)."""
    if threshold is None:
        return scored
    return scored.filter((F.col("dns_score") > CORRUPT_SCORE) & (F.col("dns_score") <= threshold))


def rank_by_score(scored: DataFrame) -> DataFrame:
    """(id, dns_score), least likely first, ties by id (a distributed range sort)."""
    return scored.select("id", "dns_score").orderBy("dns_score", "id")


def topic_mix_precision(mixes: DataFrame, column: str = "topic_mix", bits: int = 32) -> DataFrame:
    """Round every element to the nearest 32-bit float and widen it back.

    At 64 bits the job is the identity.  Null elements stay null.
    """
    if bits == 64:
        return mixes
    if bits != 32:
        raise ValueError("precision must be 32 or 64 bits")
    return mixes.withColumn(column, F.col(column).cast("array<float>").cast("array<double>"))
