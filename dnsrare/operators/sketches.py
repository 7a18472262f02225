"""Bounded-memory summaries: heavy hitters and approximate weighted quantiles.

Both are mergeable, so memory per task is bounded by the summary's size, never by
the number of rows, and one pass over the rows is enough.

* Heavy hitters use Misra-Gries summaries with ``k`` counters: every
  estimate undercounts by at most R / (k + 1), where R is the total weight.
* Approximate quantiles read Spark's own quantile sketches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrare.operators.quantiles import sketched_shares


def _misra_gries_reduce(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most k counters: subtract the (k+1)-th largest count from all."""
    if len(counts) <= k:
        return counts
    ordered = counts.sort_values(ascending=False)
    cut = ordered.iloc[k]
    kept = ordered.iloc[:k] - cut
    return kept[kept > 0]


def _heavy_partition(key_col: str, k: int):
    def run(batches):
        summary, rows = pd.Series(dtype="int64"), 0
        for pdf in batches:
            if pdf.empty:
                continue
            rows += len(pdf)
            keys = pdf[key_col].fillna("\u0000null")
            batch = keys.value_counts()
            summary = summary.add(batch, fill_value=0).astype("int64")
            summary = _misra_gries_reduce(summary, k)
        if rows:
            out = pd.DataFrame({"key": summary.index.astype(object), "weight": summary.to_numpy(), "all_rows": False})
            out.loc[out["key"] == "\u0000null", "key"] = None
            yield out
            yield pd.DataFrame({"key": [None], "weight": [rows], "all_rows": [True]})

    return run


def heavy_hitters(df: DataFrame, key_col: str, share: float, k: int = 2000) -> DataFrame:
    """Keys whose estimated share of rows is at least ``share``, with their
    estimated row counts (undercounting by at most rows / (k + 1))."""
    # Each summary carries the number of its rows, so the rows are read once.
    schema = "key string, weight long, all_rows boolean"
    partial = df.select(F.col(key_col).cast("string").alias(key_col)).mapInPandas(
        _heavy_partition(key_col, k), schema)
    merged = partial.groupBy("all_rows", "key").agg(F.sum("weight").alias("weight"))
    # The merged summary keeps the k largest counters minus the (k+1)-th.
    total, *top = merged.orderBy(F.col("all_rows").desc(), F.col("weight").desc()).limit(k + 2).collect() or [None]
    floor = top[k]["weight"] if len(top) > k else 0
    threshold = share * total["weight"] if total else 0
    rows = [(r["key"], float(r["weight"] - floor)) for r in top[:k]
            if r["weight"] - floor >= threshold and r["weight"] - floor > 0]
    return df.sparkSession.createDataFrame(rows, f"{key_col} string, rows_estimate double")


def approx_quantiles(values: DataFrame, levels: Mapping[str, Sequence], group_col: str = "feature",
                     value_col: str = "value", weight_col: str = "weight") -> dict[str, list[float]]:
    """Weighted quantiles within 0.001 rank error, in one pass.

    ``values`` is long (group, value, integral weight).  Each cut is one of the
    group's values and cuts are non-decreasing; an empty group gives +Infinity.
    Weights between the same powers of two should be about equal, as those of
    records (1) and of feedback are: a sketch takes them at their mean.
    """
    shares = sketched_shares(values, value_col, weight_col, group_col)
    cuts = {}
    for group, ts in levels.items():
        points, share = shares.get(group, ([], []))
        at = np.searchsorted(share, np.array(ts, float) - 1e-9)
        cuts[group] = [float(points[min(i, len(points) - 1)]) if len(points) else float("inf") for i in at]
    return cuts
