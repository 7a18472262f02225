"""Analyst feedback: benign verdicts become heavily weighted training rows.

A benign row (verdict 3) stands for ``dup_factor`` copies of itself, so its
word becomes common for that client and stops looking suspicious.  The
copies are a weight column, not physical rows: cuts and counts come out the
same and no table grows a thousandfold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsrare.operators.quality import fill_defaults
from dnsrare.operators.quantiles import prefix_sums
from dnsrare.schema import MODEL_COLUMNS

BENIGN_VERDICT = "3"
THREAT_VERDICTS = ("1", "2")
# A score in decimal text, with or without an exponent.
SCORE_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def verdict(sev_col: str = "dns_sev") -> Column:
    """The verdict as a whole number in text, without spaces, '+' and leading zeros; null for other text."""
    s = F.trim(F.col(sev_col))
    return F.when(s.rlike(r"\A\+?[0-9]+\z"), F.regexp_replace(s, r"^\+?0*", ""))


def is_benign(sev_col: str = "dns_sev") -> Column:
    """Whether the verdict is 3; never null."""
    return F.coalesce(verdict(sev_col) == BENIGN_VERDICT, F.lit(False))


def feedback_benign(feedback: DataFrame, dup_factor: int = 1000) -> DataFrame:
    """Benign feedback shaped as model rows with weight ``dup_factor``; unvalidated."""
    rows = feedback.filter(is_benign()).select(*MODEL_COLUMNS)
    if dup_factor <= 0:
        rows = rows.limit(0)
    return fill_defaults(rows).withColumn("weight", F.lit(int(dup_factor)).cast("long"))


def training_records(clean: DataFrame, benign: DataFrame | None,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean records (weight 1, origin 'record') followed by benign feedback
    (origin 'feedback'); duplicates kept on both sides.

    ``extra`` record columns (such as ``id``) are carried along, null on
    feedback rows.
    """
    records = clean.select(
        *MODEL_COLUMNS, F.lit(1).cast("long").alias("weight"), F.lit("record").alias("origin"),
        *extra,
    )
    if benign is None:
        return records
    return records.unionByName(
        benign.select(*MODEL_COLUMNS, "weight", F.lit("feedback").alias("origin"),
                      *[F.lit(None).cast("string").alias(c) for c in extra])
    )


def threshold_tradeoff(feedback: DataFrame) -> DataFrame:
    """How many threats and benign records every threshold would have published.

    One row per distinct score of a rated record.  The running sums are taken
    in parallel over ranges of scores.
    """
    score = F.when(F.col("score").rlike(SCORE_PATTERN), F.col("score").try_cast("double")) + F.lit(0.0)
    threat, benign = verdict().isin(*THREAT_VERDICTS), is_benign()
    rated = feedback.filter(threat | benign).select(score.alias("threshold"), threat.alias("threat")).filter(
        (F.col("threshold") > -1) & (F.col("threshold") < float("inf")))
    # Both groups hold every score, with weight 0 where a row is of the other kind.
    weights = rated.select("threshold", F.explode(F.create_map(
        F.lit("threats"), F.col("threat").cast("long"), F.lit("benign"), (~F.col("threat")).cast("long"))).alias("kind", "n"))
    sums = prefix_sums(weights, "kind", "threshold", "n")
    upto = {kind: F.max(F.when(F.col("group") == kind, F.col("cum"))) for kind in ("threats", "benign")}
    counts = sums.table.groupBy(F.col("value").alias("threshold")).agg(*[c.alias(k) for k, c in upto.items()])
    all_threats = F.lit(sums.totals.get("threats", 0))
    return counts.select(
        "threshold", "threats", "benign", (F.col("threats") / (F.col("threats") + F.col("benign"))).alias("precision"),
        F.when(all_threats > 0, F.try_divide(F.col("threats"), all_threats)).alias("recall"))


THRESHOLD_TRADEOFF_SQL = """
WITH r AS (SELECT CAST(score AS DOUBLE) AS s, regexp_replace(trim(dns_sev), '^\\+?0*', '') AS v FROM analyst_feedback
           WHERE regexp_full_match(trim(dns_sev), '\\+?[0-9]+')
             AND regexp_full_match(score, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')),
k AS (SELECT s, count(*) FILTER (WHERE v IN ('1', '2')) AS t, count(*) FILTER (WHERE v = '3') AS b
      FROM r WHERE v IN ('1', '2', '3') AND s > -1 GROUP BY s),
c AS (SELECT s, CAST(sum(t) OVER (ORDER BY s) AS BIGINT) AS threats, CAST(sum(b) OVER (ORDER BY s) AS BIGINT) AS benign,
             sum(t) OVER () AS everything FROM k)
SELECT s AS threshold, threats, benign, threats / (threats + benign) AS precision,
       CASE WHEN everything > 0 THEN threats / everything END AS recall FROM c"""

FEEDBACK_BENIGN_SQL = """
SELECT frame_time, unix_tstamp, frame_len, ip_dst, dns_qry_name,
       coalesce(dns_qry_class, 'unknown') AS dns_qry_class,
       coalesce(dns_qry_type, '-1') AS dns_qry_type,
       coalesce(dns_qry_rcode, '-1') AS dns_qry_rcode,
       CAST(1000 AS BIGINT) AS weight
FROM analyst_feedback
WHERE regexp_full_match(trim(dns_sev), '\\+?[0-9]+')
  AND regexp_replace(trim(dns_sev), '^\\+?0*', '') = '3'"""
