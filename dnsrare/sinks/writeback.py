"""Score write-back onto capture documents, keyed by (index, id).

Only documents that exist are updated: the capture table is the left side
of the join, so no document is inserted, every other field is kept, and a
document without a new score keeps whatever score it had.  The merged
documents are written to a new location partitioned by index, so readers of
one day prune to that day's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_scores(capture: DataFrame, scores: DataFrame) -> DataFrame:
    """Every capture row with ``dns_score`` set from ``scores(index, id, dns_score)``."""
    keyed = scores.select(
        F.col("index").alias("_score_index"), F.col("id").alias("_score_id"),
        F.col("dns_score").alias("_new_score"),
    ).dropDuplicates(["_score_index", "_score_id"])
    joined = capture.join(
        keyed,
        (capture["_index"] == keyed["_score_index"]) & (capture["_id"] == keyed["_score_id"]),
        "left",
    )
    old = F.col("dns_score") if "dns_score" in capture.columns else F.lit(None).cast("double")
    merged = joined.withColumn("dns_score", F.coalesce(F.col("_new_score"), old))
    return merged.drop("_score_index", "_score_id", "_new_score")


def write_back(capture: DataFrame, scores: DataFrame, path: str) -> DataFrame:
    """Write the merged documents of every index that has scores to ``path``; returns them.

    Indexes are daily, so a run reads and writes the days of its scores, not the
    history: a capture table partitioned by index is pruned to them, and folders
    of other indexes under ``path`` stay as they are.
    """
    touched = [row[0] for row in scores.select("index").filter("index IS NOT NULL").distinct().collect()]
    merged = merge_scores(capture.filter(F.col("_index").isin(touched)), scores)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_index").parquet(path)
    return merged
