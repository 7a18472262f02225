"""Ranked host lists: lines of rank and host, separated by commas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_ranked_hosts(spark: SparkSession, path: str) -> DataFrame:
    """(rank, host) by position; further columns are ignored.

    The file has no header and no quoting.  Hosts are kept as written, and an
    empty one reads as null.
    """
    fields = F.split("value", ",", 3)
    return spark.read.text(path).select(
        F.get(fields, F.lit(0)).try_cast("long").alias("rank"),
        F.nullif(F.get(fields, F.lit(1)), F.lit("")).alias("host"))
