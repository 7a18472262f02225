"""The scheduled run: the last 30 minutes of captured hits, analysed and
written back onto their capture documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrare.config import AnalysisConfig
from dnsrare.operators.quality import clean_records, is_corrupt
from dnsrare.operators.scoring import score_threshold
from dnsrare.plans.analysis import suspicious_connects
from dnsrare.sinks.writeback import write_back
from dnsrare.sources.capture import capture_flatten, capture_lookback


def capture_suspicious_connects(capture: DataFrame, feedback: DataFrame | None,
                                top_domains: DataFrame | None, as_of_ms: int, out_dir: str,
                                lookback_ms: int = 30 * 60 * 1000,
                                config: AnalysisConfig = AnalysisConfig()) -> DataFrame:
    """Select hits by lookback, flatten them, analyse, publish, write back.

    Publishes ``scores/``, ``invalid_records/`` and ``corrupt_records/`` under
    ``out_dir`` and the updated capture documents under ``capture_scored/``.
    Returns (_index, _id, dns_score) for every kept hit that is a clean,
    non-corrupt record; repeated hits give repeated rows.
    """
    window = capture_lookback(capture, as_of_ms, lookback_ms)
    records = capture_flatten(window)
    result = suspicious_connects(records, feedback, top_domains, config, out_dir=out_dir)
    # An id may stand in two indexes with different contents: both name a hit.
    keyed = score_threshold(result.scored, config.threshold).filter("dns_score >= 0").select(
        "index", "id", "dns_score").dropDuplicates(["index", "id"])
    kept = clean_records(records).filter(~is_corrupt()).select("index", "id")
    write_back(capture, keyed, os.path.join(out_dir, "capture_scored"))
    return kept.join(keyed, ["index", "id"]).select(
        F.col("index").alias("_index"), F.col("id").alias("_id"), "dns_score"
    )
