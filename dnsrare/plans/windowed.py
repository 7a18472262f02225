"""Window-by-window analysis: every 30-minute indexing window scored on its own.

A window (w - 30 min, w] holds the hits indexed in it.  Each window gets the
analysis of the scheduled run: its clean records plus all benign feedback
fit their own 35 cuts, words and topic model, and only that window's
records are scored with them.  All windows are fitted together (see
``many_models``), so their number is not limited.
"""

from __future__ import annotations

import datetime
import os
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from dnsrare.config import AnalysisConfig
from dnsrare.operators.domains import popular_domains
from dnsrare.operators.feedback import feedback_benign
from dnsrare.operators.joins import broadcast_if_small
from dnsrare.operators.lda import topic_product
from dnsrare.operators.quality import fill_defaults, is_corrupt, is_valid
from dnsrare.plans.many_models import model_key, topics_by_model, words_by_model
from dnsrare.schema import CLEAN_COLUMNS, MODEL_COLUMNS
from dnsrare.sinks.writeback import merge_scores
from dnsrare.sources.capture import flatten_columns

WINDOW_MS = 30 * 60 * 1000
DAY_MS = 24 * 60 * 60 * 1000


def window_end(ts_ms: Column) -> Column:
    """End w of the window (w - 30 min, w] holding an indexing time in ms."""
    return ((F.floor((ts_ms - 1) / WINDOW_MS) + 1) * WINDOW_MS).cast("long")


def window_day(ts_ms: Column) -> Column:
    """UTC day whose 48 windows hold an indexing time in ms."""
    return F.date_from_unix_date(F.floor((window_end(ts_ms) - 1) / DAY_MS).cast("int"))


def _replace(rows: DataFrame, *by: str) -> DataFrameWriter:
    """A writer that replaces the partitions ``rows`` has and leaves all others."""
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by)


def window_records(hits: DataFrame) -> DataFrame:
    """Flat records of hits that have a query name, with their window end."""
    dated = F.col("_source.timestamp").isNotNull()
    return hits.filter(dated & F.col("_source.layers.dns.text_dns_qry_name").isNotNull()).select(
        window_end(F.col("_source.timestamp")).alias("window_ms"), *flatten_columns())


def score_windows(hits: DataFrame, feedback: DataFrame | None, top_domains: DataFrame | None,
                  config: AnalysisConfig = AnalysisConfig(), out_dir: str | None = None) -> DataFrame:
    """(_index, _id, window_end, dns_score) for every clean, non-corrupt hit,
    each window analysed on its own.  With ``out_dir`` the invalid and
    corrupt rows are quarantined per window and the scores written back onto
    the capture documents."""
    records = window_records(hits).persist(StorageLevel.MEMORY_AND_DISK)
    valid = records.filter(is_valid())
    clean = fill_defaults(valid)
    popular = popular_domains(top_domains) if top_domains is not None else None
    rows = clean.select("window_ms", "id", "index", *MODEL_COLUMNS,
                        F.lit(1).cast("long").alias("weight"), F.lit("record").alias("origin"))
    windows = [str(r[0]) for r in clean.select("window_ms").distinct().collect()]
    if feedback is not None and windows:
        # Every window's fit includes all benign feedback; equal rows are merged first.
        benign = feedback_benign(feedback, config.dup_factor).groupBy(*MODEL_COLUMNS).agg(F.sum("weight").alias("weight"))
        every_window = F.split(F.lit(",".join(windows)), ",").cast("array<bigint>")
        rows = rows.unionByName(benign.select(
            F.explode(every_window).alias("window_ms"),
            F.lit(None).cast("string").alias("id"), F.lit(None).cast("string").alias("index"),
            *MODEL_COLUMNS, "weight", F.lit("feedback").alias("origin")))
    worded = words_by_model(rows, popular, config.user_domain, "window_ms").persist(StorageLevel.MEMORY_AND_DISK)
    model = topics_by_model(worded, config, "window_ms")

    scored_records = worded.filter((F.col("origin") == "record") & ~is_corrupt())
    pairs = scored_records.select(
        model_key("window_ms", "ip_dst").alias("doc"),
        model_key("window_ms", "word").alias("wkey")).distinct()
    theta = model.theta.select("doc", F.col("probs").alias("topic_mix"))
    phi = model.phi.select(F.col("word").alias("wkey"), F.col("probs").alias("topic_probs"))
    phi = broadcast_if_small(phi, phi.count(), 64 + 8 * model.k)
    pair_scores = pairs.join(theta, "doc", "left").join(phi, "wkey", "left").select(
        "doc", "wkey",
        F.when(F.col("topic_mix").isNull() | F.col("topic_probs").isNull(), F.lit(0.0))
        .otherwise(topic_product()).alias("dns_score"))
    result = (
        scored_records.select(
            "index", "id", "window_ms",
            model_key("window_ms", "ip_dst").alias("doc"),
            model_key("window_ms", "word").alias("wkey"))
        .join(pair_scores, ["doc", "wkey"], "left")
        .select(F.col("index").alias("_index"), F.col("id").alias("_id"),
                F.timestamp_millis("window_ms").alias("window_end"),
                F.coalesce("dns_score", F.lit(0.0)).alias("dns_score"))
    )
    if out_dir is not None:
        result = result.persist(StorageLevel.MEMORY_AND_DISK)
        invalid = records.filter(~is_valid()).select("window_ms", *CLEAN_COLUMNS)
        _replace(invalid, "window_ms").json(os.path.join(out_dir, "invalid_records"))
        corrupt = clean.filter(is_corrupt()).select("window_ms", "id", F.lit(-1.0).alias("dns_score"))
        _replace(corrupt, "window_ms").json(os.path.join(out_dir, "corrupt_records"))
        keyed_scores = result.select(F.col("_index").alias("index"), F.col("_id").alias("id"), "dns_score")
        documents = merge_scores(hits, keyed_scores).withColumn("day", window_day(F.col("_source.timestamp")))
        _replace(documents, "day", "_index").parquet(os.path.join(out_dir, "capture_scored"))
    return result


def replay_windows(capture: DataFrame, feedback: DataFrame | None, top_domains: DataFrame | None, out_dir: str,
                   days: Sequence[datetime.date] | None = None,
                   config: AnalysisConfig = AnalysisConfig()) -> DataFrame:
    """Score all windows of whole UTC days again, such as after a change of the model.

    A day holds the 48 windows that end after its midnight, up to and with the
    next one; ``days`` is all days when absent.  Scores are kept by day under
    ``out_dir/scores``: replayed days replace their earlier scores, other days
    stay.  Quarantined rows and the updated capture documents are kept in the
    same way, by window and by day.  Returns (_index, _id, window_end, dns_score) of the replayed days.
    """
    hits = capture.filter(F.col("_source.timestamp").isNotNull())
    if days is not None:
        hits = hits.filter(window_day(F.col("_source.timestamp")).isin(*days))
    path = os.path.join(out_dir, "scores")
    scores = score_windows(hits, feedback, top_domains, config, out_dir=out_dir)
    _replace(scores.withColumn("day", F.to_date(F.col("window_end") - F.expr("INTERVAL 1 SECOND"))), "day").parquet(path)
    return scores
