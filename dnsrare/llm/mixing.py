"""Mix sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies, the
source's target divided by its size.  Lining documents up and summing that
number, a document is emitted once for every integer its stretch of the line
crosses, after the line is shifted by one random offset per source.  Rounding
errors never add up: any run of documents gets its expected copies to within one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsrare.llm.text import words
from dnsrare.tables import read_table

# Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (1, 2, 3)
# A source is repeated at most this many times.
MOST_COPIES = 3
# Documents are numbered in groups of about this many rows, so that a source
# holding a third of all rows is numbered by many tasks.
GROUP_ROWS = 5000
# Expected copies are multiples of 2**-20, which keeps their sums exact.
_UNIT_BITS = 20


def source_targets(sizes: DataFrame, weights=WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Words to take from every source; ``sizes`` has one row (source, source_size) each.

    Together the targets equal the sum of all sizes, shared by weight.  A
    target stops at ``most_copies`` times its source, and the excess goes to
    the other sources by weight.  That is one common level per unit of
    weight, found by lining sources up by the level at which they fill up.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights))
    cap = F.col("source_size") * most_copies
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.withColumns({"weight": weight, "cap": cap})
        .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
                    / F.sum("weight").over(onward))
        .withColumn("common", F.max(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))).over(everything))
        .select("source", "source_size",
                F.least(F.col("cap").cast("double"), F.coalesce(F.col("common") * F.col("weight"), F.lit(0.0))).alias("target"))
    )


def mix_sources(docs: DataFrame, seed: int = 0, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Decide how often the mix takes every document.

    ``docs`` needs doc_id, source and text.  Returns ``row`` (a struct of all
    input columns, whatever their names), size (words of the text), its
    source's source_size and target, and copies, from 0 to 3.  Reruns give
    the same copies.  Null sources form one source, ordered last; a null or
    empty text has size 0 and is taken like any other document of its source;
    a source without any words has target 0 and is not taken.  Repeated rows
    count as documents of their own.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.col("source").alias("source"),
        F.size(words(F.col("text"))).cast("long").alias("size"),
        F.xxhash64("text").alias("text_hash"))
    groups = max(1, docs.select("doc_id").count() // group_rows)
    size_class = F.floor(F.log2(F.col("size") + 1))
    rows = rows.withColumn("group", size_class * groups + F.pmod(F.xxhash64("id", "text_hash"), F.lit(groups)))

    counts = rows.groupBy("source", "group").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups_before = counts.select("source", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    targets = source_targets(counts.groupBy("source").agg(F.sum("words").alias("source_size")))
    rate = F.round(F.col("target") / F.col("source_size") * 2**_UNIT_BITS).cast("long")
    plan = groups_before.alias("g").join(targets.alias("t"), F.expr("g.source <=> t.source")).select(
        F.col("g.source").alias("plan_source"), F.col("group").alias("plan_group"), "before", "source_size", "target",
        F.when(F.col("source_size") > 0, rate).otherwise(0).alias("rate"),
        F.pmod(F.xxhash64(F.col("g.source"), F.lit(seed)), F.lit(2**_UNIT_BITS)).alias("offset"))

    # Groups and the documents in them stand in order of size, so every run of
    # similar sizes is taken at the same rate and the words taken stay near the target.
    in_group = Window.partitionBy("source", "group").orderBy("size", "id", "text_hash")
    place = F.col("before") + F.col("number")
    crossed = lambda at: F.shiftright(at * F.col("rate") + F.col("offset"), _UNIT_BITS)
    return (
        rows.withColumn("number", F.row_number().over(in_group))
        .join(plan, F.expr("source <=> plan_source AND group = plan_group"))
        .select("row", "size", "source_size", "target", (crossed(place) - crossed(place - 1)).alias("copies"))
    )


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns."""
    return (
        mix_sources(docs, seed).filter("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("row.*")
    )


def source_mix_job(spark, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))
