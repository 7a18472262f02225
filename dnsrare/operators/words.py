"""Features, cuts, bins and words.

Each training row gets five numeric features: frame length, capture time,
subdomain length, subdomain entropy and label count.  The model's 35 cuts are
exact weighted quantiles of those features (deciles of length and time over
values that are numbers, quintiles of the three domain features over their
positive values).  A record's word joins its domain class, its five bins and
its query type and response code with '_'; a record whose time or length is
not a number gets the word 'word_error'.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrare.functions.bins import bin_of
from dnsrare.functions.numbers import as_double
from dnsrare.operators.domains import add_domain_features
from dnsrare.operators.quantiles import level_quantiles
from dnsrare.schema import DECILE_FEATURES, DECILES, QUINTILE_FEATURES, QUINTILES, WORD_ERROR

# Column of each feature in the feature table.
FEATURE_COLUMNS = {
    "frame_len": "frame_len_value",
    "unix_tstamp": "unix_tstamp_value",
    "subdomain_length": "subdomain_length",
    "subdomain_entropy": "subdomain_entropy",
    "num_periods": "num_periods",
}
# Bin column of each feature, in word order.
BIN_COLUMNS = {
    "frame_len": "frame_len_bin",
    "unix_tstamp": "time_bin",
    "subdomain_length": "length_bin",
    "subdomain_entropy": "entropy_bin",
    "num_periods": "periods_bin",
}
FEATURE_LEVELS = {**{f: DECILES for f in DECILE_FEATURES}, **{f: QUINTILES for f in QUINTILE_FEATURES}}


def add_features(rows: DataFrame, popular: DataFrame | None, user_domain: str | None) -> DataFrame:
    """Domain features plus the numeric time and length (null when not a number)."""
    return add_domain_features(rows, popular, user_domain).withColumns({
        "frame_len_value": as_double("frame_len"),
        "unix_tstamp_value": as_double("unix_tstamp"),
    })


def feature_values(features: DataFrame, weight_col: str | None = "weight",
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """Long table (feature, value, weight) of the values each cut set is fitted on;
    ``extra`` columns are carried along."""
    weight = F.col(weight_col) if weight_col else F.lit(1).cast("long")
    wide = features.select(
        *extra,
        weight.cast("long").alias("weight"),
        *[F.col(c).cast("double").alias(f) for f, c in FEATURE_COLUMNS.items()],
    )
    long = wide.unpivot(["weight", *extra], list(FEATURE_COLUMNS), "feature", "value")
    keep = (
        (F.col("feature").isin(*DECILE_FEATURES) & F.col("value").isNotNull())
        | (F.col("feature").isin(*QUINTILE_FEATURES) & (F.col("value") > 0))
    )
    return long.filter(keep)


def fit_cuts(features: DataFrame, weight_col: str | None = "weight") -> dict[str, list[float]]:
    """The 35 exact cuts, keyed by feature name (a bounded driver-side table).

    All five features share the same two passes.
    """
    return level_quantiles(feature_values(features, weight_col), FEATURE_LEVELS, "value", "weight", "feature")


def add_bins(features: DataFrame, cuts: Mapping[str, Sequence[float]]) -> DataFrame:
    """Five bin columns from the literal cuts (null bins where a value is not a number)."""
    return features.withColumns({
        BIN_COLUMNS[f]: bin_of(FEATURE_COLUMNS[f], cuts[f]) for f in FEATURE_LEVELS
    })


def word_column():
    tokens = [F.col("top_domain").cast("string")]
    for f in FEATURE_LEVELS:
        tokens.append(F.col(BIN_COLUMNS[f]).cast("string"))
    tokens += [F.col("dns_qry_type"), F.col("dns_qry_rcode")]
    joined = F.concat_ws("_", *tokens)
    complete = F.lit(True)
    for t in tokens:
        complete = complete & t.isNotNull()
    return F.when(complete, joined).otherwise(F.lit(WORD_ERROR))


def add_words(features: DataFrame, cuts: Mapping[str, Sequence[float]]) -> DataFrame:
    """Bins and the word; 'word_error' when the time or length is not a number."""
    return add_bins(features, cuts).withColumn("word", word_column())


def _bin_sql(value: str, feature: str) -> str:
    cuts = f"(SELECT cuts FROM cut_lists WHERE feature = '{feature}')"
    below = f"len(list_filter({cuts}, lambda c: c < {value}))"
    return f"CAST(CASE WHEN {value} IS NULL THEN NULL WHEN {below} = len({cuts}) THEN -1 ELSE {below} END AS INTEGER)"


# Reference SQL (DuckDB): training rows with bins and words, from the reference cuts.
WORDED_TRAINING_SQL = """
WITH cut_lists AS (SELECT feature, list(cut ORDER BY position) AS cuts FROM ({feature_cuts}) GROUP BY feature),
s AS (SELECT *, CASE WHEN {number_frame_len} THEN CAST(frame_len AS DOUBLE) END AS fl,
             CASE WHEN {number_unix_tstamp} THEN CAST(unix_tstamp AS DOUBLE) END AS ts,
             CAST(CASE WHEN domain = 'norvane' THEN 2
                       WHEN domain IN (SELECT DISTINCT split_part(host, '.', 1) FROM top_domains
                                       WHERE host IS NOT NULL) THEN 1 ELSE 0 END AS INTEGER) AS top_domain
      FROM ({labelled_stats})),
b AS (SELECT *, """ + ", ".join([
    _bin_sql("fl", "frame_len") + " AS frame_len_bin",
    _bin_sql("ts", "unix_tstamp") + " AS time_bin",
    _bin_sql("CAST(subdomain_length AS DOUBLE)", "subdomain_length") + " AS length_bin",
    _bin_sql("subdomain_entropy", "subdomain_entropy") + " AS entropy_bin",
    _bin_sql("CAST(num_periods AS DOUBLE)", "num_periods") + " AS periods_bin",
]) + """ FROM s)
SELECT *, CASE WHEN fl IS NULL OR ts IS NULL THEN 'word_error'
               ELSE concat_ws('_', top_domain, frame_len_bin, time_bin, length_bin, entropy_bin, periods_bin,
                              dns_qry_type, dns_qry_rcode) END AS word
FROM b"""

FEATURE_BINS_SQL = ("SELECT id, frame_len_bin, time_bin, length_bin, entropy_bin, periods_bin FROM ("
                    + WORDED_TRAINING_SQL + ") WHERE origin = 'record'")
DNS_WORDS_SQL = "SELECT id, ip_dst, word FROM (" + WORDED_TRAINING_SQL + ") WHERE origin = 'record'"
CLIENT_WORD_COUNTS_SQL = (
    "SELECT ip_dst, word, CAST(sum(weight) AS BIGINT) AS n FROM (" + WORDED_TRAINING_SQL + ") "
    "WHERE word <> 'word_error' AND ip_dst IS NOT NULL GROUP BY ip_dst, word"
)
WORD_DICTIONARY_SQL = (
    "SELECT word, CAST(row_number() OVER (ORDER BY word) - 1 AS INTEGER) AS word_id FROM "
    "(SELECT DISTINCT word FROM (" + CLIENT_WORD_COUNTS_SQL + "))"
)
RARE_CLIENT_WORDS_SQL = (
    "SELECT word, min(ip_dst) AS ip_dst, min(n) AS n FROM (" + CLIENT_WORD_COUNTS_SQL + ") "
    "GROUP BY word HAVING count(*) = 1"
)
WORD_FREQUENCIES_SQL = (
    "WITH r AS (SELECT * FROM (" + WORDED_TRAINING_SQL + ") WHERE origin = 'record' AND word <> 'word_error') "
    "SELECT word, count(*) AS rows, count(DISTINCT ip_dst) AS clients, "
    "CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM r) AS share FROM r GROUP BY word"
)
