"""Dense 0-based ids in sort order, without a single-partition window."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dnsrare.operators.joins import broadcast_if_small
from dnsrare.session import checkpoint_dir, materialize


def _local_positions(batches):
    seen = 0
    for pdf in batches:
        n = len(pdf)
        yield pdf.assign(local=np.arange(seen, seen + n, dtype="int64"))
        seen += n


def dense_ids(df: DataFrame, order_col: str, id_col: str, id_type: str = "long",
              partitions: int | None = None) -> DataFrame:
    """Give each distinct ``order_col`` value its 0-based position in ascending order.

    Distinct values are range-partitioned and sorted; each partition numbers
    its rows, and the small per-partition counts become offsets, so the
    numbering runs in parallel and equals a global ``row_number() - 1``.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = df.select(order_col).filter(F.col(order_col).isNotNull()).distinct()
    ranged = (
        distinct.repartitionByRange(n_parts, order_col)
        .sortWithinPartitions(order_col)
        .withColumn("pid", F.spark_partition_id())
    )
    schema = T.StructType(
        [f for f in ranged.schema.fields] + [T.StructField("local", T.LongType())]
    )
    # Checkpointed, not cached: the offsets must come from the very rows they
    # are added to, and a recomputed range partitioning could differ.
    local = materialize(ranged.mapInPandas(_local_positions, schema))
    counts = sorted(
        (r["pid"], int(r["n"])) for r in local.groupBy("pid").agg(F.count("*").alias("n")).collect()
    )
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    offset_df = spark.createDataFrame(offsets or [], "pid int, offset long")
    offset_df = broadcast_if_small(offset_df, len(offsets), 16)
    return local.join(offset_df, "pid").select(
        order_col, (F.col("offset") + F.col("local")).cast(id_type).alias(id_col)
    )
