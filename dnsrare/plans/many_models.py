"""Many independent models at once: every window or day with its own cuts, words and topics.

Rows carry the number of their model in a column of the caller's choice.  All
models share the passes over the data instead of running one after another:

* cuts come from one prefix-sum pass grouped by (model, feature), and each
  distinct value emits only the cut positions it answers;
* bins compare a value with its model's cut array;
* the topic model fits (model, client) documents and (model, word) words, each
  model normalized on its own, so the result equals separate fits.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsrare.config import AnalysisConfig
from dnsrare.operators.joins import broadcast_if_small
from dnsrare.operators.lda import TopicModel, fit_lda
from dnsrare.operators.quantiles import PrefixSums, equal_level_cuts, prefix_sums
from dnsrare.operators.words import (
    BIN_COLUMNS,
    FEATURE_COLUMNS,
    FEATURE_LEVELS,
    add_features,
    feature_values,
    word_column,
)
from dnsrare.schema import WORD_ERROR

# Separates the model from a client or word in the joint fit's keys.
SEP = "\u0001"


def model_key(by: str, name: str) -> Column:
    """The key of a model's client or word in the joint fit."""
    return F.concat_ws(SEP, F.col(by).cast("string"), F.col(name))


def key_parts(key: str) -> tuple[Column, Column]:
    """The model number and the name of a key."""
    c = F.col(key)
    return F.substring_index(c, SEP, 1).cast("long"), F.substr(c, F.instr(c, SEP) + 1)


def _bin_against(value: Column, cuts: Column) -> Column:
    """Position of the first cut >= value, -1 above all; no cuts means +Infinity cuts."""
    below = F.size(F.filter(cuts, lambda c: c < value))
    return (
        F.when(value.isNull(), F.lit(None))
        .when(cuts.isNull(), F.lit(0))
        .when(below == F.size(cuts), F.lit(-1))
        .otherwise(below)
        .cast("int")
    )


def _cut_arrays(ps: PrefixSums, by: str) -> DataFrame:
    """(``by``, one cut array per feature) from the grouped prefix sums."""
    parts = []
    for levels in sorted({len(v) for v in FEATURE_LEVELS.values()}):
        feats = [f for f, lv in FEATURE_LEVELS.items() if len(lv) == levels]
        table = ps.table.filter(F.substring_index("group", SEP, -1).isin(*feats))
        totals = {g: t for g, t in ps.totals.items() if g.split(SEP, 1)[1] in feats}
        parts.append(equal_level_cuts(PrefixSums(table=table, totals=totals), levels))
    cuts = parts[0]
    for p in parts[1:]:
        cuts = cuts.unionByName(p)
    arrays = (
        cuts.select(F.substring_index("group", SEP, 1).cast("long").alias(by),
                    F.substring_index("group", SEP, -1).alias("feature"), "position", "cut")
        .groupBy(by, "feature")
        .agg(F.array_sort(F.collect_list(F.struct("position", "cut"))).alias("pc"))
        .select(by, "feature", F.transform("pc", lambda x: x["cut"]).alias("cuts"))
    )
    return arrays.groupBy(by).agg(*[
        F.max(F.when(F.col("feature") == f, F.col("cuts"))).alias(f"{f}_cuts") for f in FEATURE_LEVELS
    ])


def words_by_model(rows: DataFrame, popular: DataFrame | None, user_domain: str | None, by: str) -> DataFrame:
    """Weighted rows with the bins and words of their own model's cuts."""
    features = add_features(rows, popular, user_domain).persist(StorageLevel.MEMORY_AND_DISK)
    values = feature_values(features.withColumn("_model", F.col(by)), "weight", extra=("_model",)).select(
        model_key("_model", "feature").alias("group"), "value", "weight")
    sums = prefix_sums(values, "group", "value", "weight")
    models = len({group.split(SEP, 1)[0] for group in sums.totals})
    binned = features.join(broadcast_if_small(_cut_arrays(sums, by), models, 2048), by, "left").withColumns({
        BIN_COLUMNS[f]: _bin_against(F.col(FEATURE_COLUMNS[f]), F.col(f"{f}_cuts")) for f in FEATURE_LEVELS
    })
    return binned.withColumn("word", word_column()).drop(*[f"{f}_cuts" for f in FEATURE_LEVELS])


def topics_by_model(worded: DataFrame, config: AnalysisConfig, by: str) -> TopicModel:
    """Topics of every model; documents and words are named by ``model_key``."""
    counts = (
        worded.filter((F.col("word") != WORD_ERROR) & F.col("ip_dst").isNotNull())
        .groupBy(by, "ip_dst", "word").agg(F.sum("weight").alias("n"))
    )
    corpus = counts.select(model_key(by, "ip_dst").alias("doc"), model_key(by, "word").alias("word"), "n")
    return fit_lda(corpus, k=config.topic_count, alpha=config.alpha, beta=config.beta,
                   max_iterations=config.max_iterations, seed=config.seed, model_sep=SEP)
