"""Exact weighted ECDF and non-interpolated quantiles, distributed.

For each group (a feature) and each distinct value v, the ECDF is the share
of weight at or below v.  The quantile at level t is the least value whose
ECDF is at least t; it is always one of the values and +Infinity when the
group is empty.

A global window would put a whole column into one task, so the running sum
is distributed:

1. pre-aggregate weight per distinct (group, value) (map-side combine, so a
   value that holds a third of all rows collapses early);
2. range-partition the distinct values, sort within partitions and take
   running sums inside each partition (vectorized, one pass);
3. collect the per-partition totals (one row per partition and group, a
   bounded table), turn them into offsets and add them back with a
   broadcast join of that small table.

Quantiles need no running sum over all values.  A first pass keeps a mergeable
sketch per group, which tells within about 0.1% where each level lies.  The
second pass counts exactly, but keeps values apart only inside the narrow
brackets around the levels; all others collapse into one sum per gap before the
shuffle.  Should an answer lie outside its bracket, the brackets are widened.

Levels are compared as exact fractions (``cum * den >= total * num``) over
integer weights, so 0.3 really means 3/10 and no rounding can move a cut.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dnsrare.operators.joins import broadcast_if_small
from dnsrare.session import checkpoint_dir, materialize

INF = float("inf")
# Size of a sketch, for ranks within about 0.04%, and how many of its quantiles are read.
SKETCH_SIZE = 8000
SKETCH_READS = 5000
# Share of weight on either side of a level that its bracket holds; the last one holds everything.
BRACKET_MARGINS = (0.002, 0.02, 1.0)


@dataclass
class PrefixSums:
    """Distinct values with their weight and cumulative weight, and group totals."""

    table: DataFrame          # group, value, weight, cum
    totals: dict              # group -> total weight (int)
    cached: DataFrame | None = None

    def release(self) -> None:
        """Nothing is cached; the checkpointed rows are cleaned with their references."""


def _local_running_sums(batches):
    """Running weight per group inside one sorted partition, carried across batches."""
    carry_group = None
    carry = 0
    for pdf in batches:
        if pdf.empty:
            continue
        groups = pdf["group"]
        cums = pdf["weight"].groupby(groups, sort=False).cumsum().astype("int64")
        if carry_group is not None:
            cums = cums + (groups == carry_group).astype("int64") * carry
        carry_group = groups.iloc[-1]
        carry = int(cums.iloc[-1])
        yield pdf.assign(local=cums)


def prefix_sums(values: DataFrame, group_col: str | None, value_col: str,
                weight_col: str | None = None, partitions: int | None = None) -> PrefixSums:
    """Cumulative weight at each distinct value of each group.

    ``values`` holds one row per observation; ``weight_col`` (integral) is 1
    when absent.  Null values are left out.
    """
    spark = values.sparkSession
    group = F.col(group_col).cast("string") if group_col else F.lit("")
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    distinct = (
        values.filter(F.col(value_col).isNotNull())
        .select(group.alias("group"), F.col(value_col).cast("double").alias("value"),
                weight.alias("weight"))
        .groupBy("group", "value")
        .agg(F.sum("weight").alias("weight"))
    )
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        distinct.repartitionByRange(n_parts, "group", "value")
        .sortWithinPartitions("group", "value")
        .withColumn("pid", F.spark_partition_id())
    )
    schema = T.StructType([
        T.StructField("group", T.StringType()), T.StructField("value", T.DoubleType()),
        T.StructField("weight", T.LongType()), T.StructField("pid", T.IntegerType()),
        T.StructField("local", T.LongType()),
    ])
    # Checkpointed, not cached: the offsets must come from the very rows they
    # are added to, and a recomputed range partitioning could differ.
    checkpoint_dir(spark)
    local = materialize(ranged.mapInPandas(_local_running_sums, schema))
    part_totals = (
        local.groupBy("pid", "group").agg(F.max("local").alias("part_total")).collect()
    )
    by_group: dict[str, list[tuple[int, int]]] = {}
    for row in part_totals:
        by_group.setdefault(row["group"], []).append((row["pid"], int(row["part_total"])))
    offsets = []
    totals = {}
    for g, parts in by_group.items():
        running = 0
        for pid, tot in sorted(parts):
            offsets.append((pid, g, running))
            running += tot
        totals[g] = running
    offset_schema = "pid int, group string, offset long"
    offset_df = spark.createDataFrame(offsets or [], offset_schema)
    offset_df = broadcast_if_small(offset_df, len(offsets), 48)
    table = (
        local.join(offset_df, ["pid", "group"], "inner")
        .select("group", "value", "weight", (F.col("offset") + F.col("local")).alias("cum"))
    )
    return PrefixSums(table=table, totals=totals, cached=local)


def as_fraction(level) -> Fraction:
    """A level written as a decimal literal, as an exact fraction."""
    return Fraction(Decimal(str(level)))


def ecdf(values: DataFrame, value_col: str, weight_col: str | None = None,
         group_col: str | None = None) -> DataFrame:
    """value, rows (weight at the value), ecdf (share of weight at or below it)."""
    ps = prefix_sums(values, group_col, value_col, weight_col)
    spark = values.sparkSession
    totals_df = spark.createDataFrame(list(ps.totals.items()) or [], "group string, total long")
    totals_df = broadcast_if_small(totals_df, len(ps.totals), 48)
    out = ps.table.join(totals_df, "group").select(
        *(["group"] if group_col else []),
        "value",
        F.col("weight").alias("rows"),
        (F.col("cum").cast("double") / F.col("total").cast("double")).alias("ecdf"),
    )
    if group_col:
        out = out.withColumnRenamed("group", group_col)
    return out


def quantiles_from_prefix(ps: PrefixSums, levels: Mapping[str, Sequence]) -> dict[str, list[float]]:
    """Cuts per group: for each level t the least value with cum/total >= t.

    One aggregation over the prefix table computes every cut at once; a group
    with no values gets +Infinity at every level.
    """
    exprs = []
    keys = []
    for g, ts in levels.items():
        total = ps.totals.get(g, 0)
        for i, t in enumerate(ts):
            frac = as_fraction(t)
            cond = (F.col("group") == g) & (
                F.col("cum") * F.lit(frac.denominator) >= F.lit(total * frac.numerator)
            )
            keys.append((g, i))
            exprs.append(F.min(F.when(cond, F.col("value"))).alias(f"c{len(exprs)}"))
    row = ps.table.agg(*exprs).collect()[0] if exprs else None
    cuts: dict[str, list[float]] = {g: [INF] * len(ts) for g, ts in levels.items()}
    for j, (g, i) in enumerate(keys):
        v = row[f"c{j}"] if row is not None else None
        cuts[g][i] = INF if v is None else float(v)
    return cuts


def _observations(values: DataFrame, value_col: str, weight_col: str | None, group_col: str | None) -> DataFrame:
    """(group, value, weight) of every row that counts."""
    return values.select(
        (F.col(group_col).cast("string") if group_col else F.lit("")).alias("group"),
        F.col(value_col).cast("double").alias("value"),
        (F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")).alias("weight"),
    ).filter(F.col("value").isNotNull() & (F.col("weight") > 0))


def sketched_shares(values: DataFrame, value_col: str = "value", weight_col: str | None = None,
                    group_col: str | None = None) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Per group, some of its values in order and about which share of its weight lies at or below each.

    Sketches count rows, so weights get one sketch for every power of two; within
    it they are taken at their mean.  The result is small at any size of input.
    """
    # One text instead of thousands of literals, each of which would cost the planner time.
    ranks = F.split(F.lit(" ".join(str((i + 1) / SKETCH_READS) for i in range(SKETCH_READS))), " ").cast("array<double>")
    sketches = (
        _observations(values, value_col, weight_col, group_col)
        .filter(~F.isnan("value"))
        .groupBy("group", F.floor(F.log2("weight")).alias("power"))
        .agg(F.sum("weight").alias("weight"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")))
    found: dict[str, list] = {}
    for row in sketches.select("group", "weight", F.kll_sketch_get_quantile_double("sketch", ranks).alias("points")).collect():
        found.setdefault(row.group, []).append((row.weight, row.points))
    shares = {}
    for group, parts in found.items():
        points = np.concatenate([points for _, points in parts])
        mass = np.concatenate([np.full(len(points), weight / len(points)) for weight, points in parts])
        order = np.argsort(points, kind="stable")
        total = np.cumsum(mass[order])
        shares[group] = points[order], total / total[-1]
    return shares


def _brackets(shares: tuple[np.ndarray, np.ndarray] | None, levels: Sequence, margin: float) -> list[tuple[float | None, float | None]]:
    """Disjoint ranges of values, in order, that should hold the levels; None leaves a side open."""
    if shares is None or margin >= 1:
        return [(None, None)]
    points, share = shares
    merged: list[tuple[float | None, float | None]] = []
    for t in sorted(map(float, levels)):
        low, high = np.searchsorted(share, t - margin) - 1, np.searchsorted(share, t + margin)
        low = float(points[low]) if low >= 0 else None
        high = float(points[high]) if high < len(points) else None
        if merged and (low is None or merged[-1][1] is None or low <= merged[-1][1]):
            merged[-1] = merged[-1][0], high
        else:
            merged.append((low, high))
    return merged


def _stretch(brackets: Sequence[tuple[float | None, float | None]]) -> Column:
    """Which stretch of its group a value lies in: odd inside a bracket, even between brackets."""
    place = F.lit(0)
    for low, high in brackets:
        place = place + (F.lit(1) if low is None else (F.col("value") >= low).cast("int"))
        if high is not None:
            place = place + (F.col("value") > high).cast("int")
    return place


def level_quantiles(values: DataFrame, levels: Mapping[str, Sequence], value_col: str = "value",
                    weight_col: str | None = None, group_col: str | None = None,
                    shares: dict | None = None) -> dict[str, list[float]]:
    """Exact weighted quantiles at each group's own levels; +Infinity for a group without values."""
    rows = _observations(values, value_col, weight_col, group_col).filter(F.col("group").isin(*levels))
    shares = sketched_shares(rows, "value", "weight", "group") if shares is None else shares
    for margin in BRACKET_MARGINS:
        brackets = {g: _brackets(shares.get(g), ts, margin) for g, ts in levels.items()}
        stretch = F.lit(0)
        for g, ranges in brackets.items():
            stretch = F.when(F.col("group") == g, _stretch(ranges)).otherwise(stretch)
        # A gap between brackets is one row, at its least value.
        counted = rows.withColumn("stretch", stretch).groupBy(
            "group", "stretch", F.when(F.col("stretch") % 2 == 1, F.col("value")).alias("kept")
        ).agg(F.min("value").alias("value"), F.sum("weight").alias("weight"))
        cuts = quantiles_from_prefix(prefix_sums(counted, "group", "value", "weight"), levels)
        if all(_within(cut, brackets[g]) for g, found in cuts.items() for cut in found):
            break
    return cuts


def _within(cut: float, brackets: Sequence[tuple[float | None, float | None]]) -> bool:
    return any((low is None or cut >= low) and (high is None or cut <= high) for low, high in brackets)


def quantiles(values: DataFrame, value_col: str, levels: Sequence, weight_col: str | None = None,
              group_col: str | None = None, groups: Sequence[str] | None = None) -> dict[str, list[float]]:
    """Exact weighted quantiles per group, as a small driver-side table of cuts."""
    shares = None
    if groups is None:
        shares = sketched_shares(values, value_col, weight_col, group_col)
        groups = sorted(shares) if group_col else [""]
    return level_quantiles(values, {g: list(levels) for g in groups}, value_col, weight_col, group_col, shares)


def cuts_frame(spark, cuts: Mapping[str, Sequence[float]], levels: Mapping[str, Sequence] | None = None,
               feature_col: str = "feature") -> DataFrame:
    """A (feature, position, cut) table from driver-side cuts, in feature order."""
    rows = []
    for g, cs in cuts.items():
        for i, c in enumerate(cs):
            rows.append((g, i, float(c)))
    schema = T.StructType([
        T.StructField(feature_col, T.StringType()), T.StructField("position", T.IntegerType()),
        T.StructField("cut", T.DoubleType()),
    ])
    return spark.createDataFrame(rows, schema)


# Reference SQL (DuckDB).  {clean} is the clean-records query; {number} tests a column.
ECDF_FRAME_LEN_SQL = """
WITH v AS (SELECT CAST(frame_len AS DOUBLE) AS value FROM ({clean}) WHERE {number_frame_len}),
d AS (SELECT value, count(*) AS rows FROM v GROUP BY value)
SELECT value, rows, CAST(sum(rows) OVER (ORDER BY value) AS DOUBLE) / sum(rows) OVER () AS ecdf FROM d"""

_LEVEL_CUT_SQL = """
WITH v AS ({values}),
d AS (SELECT {keys} value, sum(w) AS w FROM v GROUP BY ALL),
c AS (SELECT *, sum(w) OVER (PARTITION BY {partition} ORDER BY value) AS cum,
             sum(w) OVER (PARTITION BY {partition}) AS total FROM d),
l AS (SELECT * FROM (VALUES {levels}) AS t(position, t, num, den))
"""

EXACT_TIME_QUANTILES_SQL = _LEVEL_CUT_SQL.format(
    values="SELECT CAST(unix_tstamp AS DOUBLE) AS value, 1 AS w FROM ({clean}) WHERE {number_unix_tstamp}",
    keys="", partition="1",
    levels="(0, 0.001, 1, 1000), (1, 0.01, 1, 100), (2, 0.25, 1, 4), (3, 0.5, 1, 2), (4, 0.75, 3, 4), "
           "(5, 0.99, 99, 100), (6, 0.999, 999, 1000), (7, 1.0, 1, 1)",
) + """
SELECT CAST(l.t AS DOUBLE) AS t, coalesce(min(value) FILTER (WHERE cum * den >= total * num),
                                          'Infinity'::DOUBLE) AS quantile
FROM l LEFT JOIN c ON true GROUP BY l.t"""

_DECILE_LEVELS = ", ".join(f"({i}, {i + 1}, 10)" for i in range(10))

DECILE_CUTS_SQL = """
WITH v AS (
  SELECT 'frame_len' AS feature, CAST(frame_len AS DOUBLE) AS value FROM ({clean}) WHERE {number_frame_len}
  UNION ALL
  SELECT 'unix_tstamp', CAST(unix_tstamp AS DOUBLE) FROM ({clean}) WHERE {number_unix_tstamp}),
d AS (SELECT feature, value, count(*) AS w FROM v GROUP BY ALL),
c AS (SELECT *, sum(w) OVER (PARTITION BY feature ORDER BY value) AS cum,
             sum(w) OVER (PARTITION BY feature) AS total FROM d),
f AS (SELECT * FROM (VALUES ('frame_len'), ('unix_tstamp')) AS f(feature)),
l AS (SELECT * FROM (VALUES """ + _DECILE_LEVELS + """) AS t(position, num, den))
SELECT f.feature, CAST(l.position AS INTEGER) AS position,
       coalesce(min(c.value) FILTER (WHERE c.cum * l.den >= c.total * l.num), 'Infinity'::DOUBLE) AS cut
FROM f CROSS JOIN l LEFT JOIN c ON c.feature = f.feature
GROUP BY f.feature, l.position"""


def equal_level_cuts(ps: PrefixSums, denominator: int) -> DataFrame:
    """(group, position, cut) for the levels i / denominator, i = 1..denominator,
    for any number of groups.

    A distinct value answers exactly the levels i with
    floor(cum_before * den / total) < i <= floor(cum * den / total), so each
    row emits only the positions it answers (integer arithmetic, no per-level
    aggregate).  Groups without values produce no rows.
    """
    spark = ps.table.sparkSession
    totals = spark.createDataFrame(list(ps.totals.items()) or [], "group string, total long")
    totals = broadcast_if_small(totals, len(ps.totals), 48)
    den = F.lit(int(denominator)).cast("long")
    hi = F.floor(F.col("cum") * den / F.col("total"))
    lo = F.floor((F.col("cum") - F.col("weight")) * den / F.col("total"))
    answered = ps.table.join(totals, "group").filter(hi > lo).select(
        "group", "value", F.sequence((lo + 1).cast("int"), hi.cast("int")).alias("levels"))
    return answered.select("group", F.explode("levels").alias("level"), "value").select(
        "group", (F.col("level") - 1).alias("position"), F.col("value").alias("cut"))

_QUINTILE_LEVELS = ", ".join(f"({i}, {i + 1}, 5)" for i in range(5))

# Quintile cuts of the positive domain features; {stats} is the per-row
# feature table (subdomain_length, subdomain_entropy, num_periods, weight).
WEIGHTED_QUINTILE_CUTS_SQL = """
WITH v AS (
  SELECT 'subdomain_length' AS feature, CAST(subdomain_length AS DOUBLE) AS value, weight FROM ({stats})
  UNION ALL SELECT 'subdomain_entropy', subdomain_entropy, weight FROM ({stats})
  UNION ALL SELECT 'num_periods', CAST(num_periods AS DOUBLE), weight FROM ({stats})),
d AS (SELECT feature, value, sum(weight) AS w FROM v WHERE value > 0 GROUP BY ALL),
c AS (SELECT *, sum(w) OVER (PARTITION BY feature ORDER BY value) AS cum,
             sum(w) OVER (PARTITION BY feature) AS total FROM d),
f AS (SELECT * FROM (VALUES ('subdomain_length'), ('subdomain_entropy'), ('num_periods')) AS f(feature)),
l AS (SELECT * FROM (VALUES """ + _QUINTILE_LEVELS + """) AS t(position, num, den))
SELECT f.feature, CAST(l.position AS INTEGER) AS position,
       coalesce(min(c.value) FILTER (WHERE c.cum * l.den >= c.total * l.num), 'Infinity'::DOUBLE) AS cut
FROM f CROSS JOIN l LEFT JOIN c ON c.feature = f.feature
GROUP BY f.feature, l.position"""

# Decile cuts of frame length and time over {rows} (frame_len, unix_tstamp, weight).
WEIGHTED_DECILE_CUTS_SQL = """
WITH v AS (
  SELECT 'frame_len' AS feature, CAST(frame_len AS DOUBLE) AS value, weight FROM ({rows})
  WHERE {number_frame_len}
  UNION ALL
  SELECT 'unix_tstamp', CAST(unix_tstamp AS DOUBLE), weight FROM ({rows}) WHERE {number_unix_tstamp}),
d AS (SELECT feature, value, sum(weight) AS w FROM v GROUP BY ALL),
c AS (SELECT *, sum(w) OVER (PARTITION BY feature ORDER BY value) AS cum,
             sum(w) OVER (PARTITION BY feature) AS total FROM d),
f AS (SELECT * FROM (VALUES ('frame_len'), ('unix_tstamp')) AS f(feature)),
l AS (SELECT * FROM (VALUES """ + _DECILE_LEVELS + """) AS t(position, num, den))
SELECT f.feature, CAST(l.position AS INTEGER) AS position,
       coalesce(min(c.value) FILTER (WHERE c.cum * l.den >= c.total * l.num), 'Infinity'::DOUBLE) AS cut
FROM f CROSS JOIN l LEFT JOIN c ON c.feature = f.feature
GROUP BY f.feature, l.position"""

WEIGHTED_PRICE_DECILES_SQL = """
WITH d AS (SELECT l_extendedprice AS value, sum(CAST(round(l_quantity * 100) AS BIGINT)) AS w
           FROM lineitem WHERE l_extendedprice IS NOT NULL AND l_quantity > 0 GROUP BY 1),
c AS (SELECT *, sum(w) OVER (ORDER BY value) AS cum, sum(w) OVER () AS total FROM d),
l AS (SELECT * FROM (VALUES """ + _DECILE_LEVELS + """) AS t(position, num, den))
SELECT CAST(l.position AS INTEGER) AS position, CAST(l.num AS DOUBLE) / l.den AS t,
       coalesce(min(c.value) FILTER (WHERE c.cum * l.den >= c.total * l.num), 'Infinity'::DOUBLE) AS cut
FROM l LEFT JOIN c ON true GROUP BY l.position, l.num, l.den"""

FEATURE_CUTS_SQL = (
    "SELECT * FROM (" + WEIGHTED_DECILE_CUTS_SQL + ") UNION ALL SELECT * FROM ("
    + WEIGHTED_QUINTILE_CUTS_SQL.replace("{stats}", "{training_stats}") + ")"
)
