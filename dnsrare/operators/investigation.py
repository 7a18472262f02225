"""Tables that investigators search: lookup history, regular lookups, volume bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dnsrare.functions.answers import string_list
from dnsrare.functions.numbers import as_double
from dnsrare.operators.quality import is_valid

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DAY_SECONDS = 86400


def passive_dns(records: DataFrame) -> DataFrame:
    """Which name resolved to which address, for how many clients, and from when to when.

    Valid records with an answer count.  Names are compared without trailing
    dots and without the case of A-Z; an address listed twice in one answer
    counts once for it.
    """
    answers = F.coalesce(string_list("dns_a"), F.array("dns_a"))
    addresses = F.array_distinct(F.filter(answers, lambda a: a.isNotNull() & (a != "")))
    pairs = records.filter(is_valid() & (F.col("dns_a") != "")).select(
        F.rtrim(F.translate("dns_qry_name", UPPER, LOWER), F.lit(".")).alias("name"),
        F.explode(addresses).alias("address"), "ip_dst", as_double("unix_tstamp").alias("seen"))
    # One row per client first, so that a popular name is small when its clients are counted.
    per_client = pairs.groupBy("name", "address", "ip_dst").agg(
        F.count(F.lit(1)).alias("rows"), F.min("seen").alias("first"), F.max("seen").alias("last"))
    return per_client.groupBy("name", "address").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("clients"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))


def beacon_suspects(clean: DataFrame, min_gaps: int = 10) -> DataFrame:
    """Clients that look up one name at regular intervals.

    The gaps lie between neighbouring distinct times of a client and name;
    ``spread`` is their standard deviation over their mean, 0 for a perfect
    rhythm.  Gaps are summarized day by day and the days then combined, so no
    task sorts all lookups of a busy client.
    """
    key = ["ip_dst", "dns_qry_name"]
    times = clean.select(*key, as_double("unix_tstamp").alias("t")).filter(F.col("t").isNotNull()).distinct()
    times = times.withColumn("day", F.floor(F.col("t") / DAY_SECONDS))
    gap = F.col("t") - F.lag("t").over(Window.partitionBy(*key, "day").orderBy("t"))
    days = times.withColumn("gap", gap).groupBy(*key, "day").agg(
        F.min("t").alias("first"), F.max("t").alias("last"), F.count("gap").alias("gaps"),
        F.avg("gap").alias("day_mean"), F.var_pop("gap").alias("day_variance"))
    group = Window.partitionBy(*key)
    days = days.withColumns({
        "between": F.col("first") - F.lag("last").over(group.orderBy("day")),
        "all_gaps": F.sum("gaps").over(group) + F.count(F.lit(1)).over(group) - 1,
        "length": F.max("last").over(group) - F.min("first").over(group),
    }).filter(F.col("all_gaps") >= min_gaps).withColumn("mean_gap", F.col("length") / F.col("all_gaps"))
    inside = F.col("gaps") * (F.col("day_variance") + F.pow(F.col("day_mean") - F.col("mean_gap"), 2))
    squares = F.coalesce(inside, F.lit(0.0)) + F.coalesce(F.pow(F.col("between") - F.col("mean_gap"), 2), F.lit(0.0))
    return days.groupBy(*key, "all_gaps", "mean_gap").agg(F.sum(squares).alias("squares")).select(
        *key, (F.col("all_gaps") + 1).alias("lookups"), "mean_gap",
        (F.sqrt(F.col("squares") / F.col("all_gaps")) / F.col("mean_gap")).alias("spread"))


def client_volume_bands(clean: DataFrame, base: int = 10) -> DataFrame:
    """Clients and their records per logarithmic band of volume.

    A band is log10(volume) / log10(base) in double precision, cut to a whole
    number; rounding can put an exact power of the base one band lower.
    """
    if base <= 1:
        raise ValueError("the base must be above 1")
    volumes = clean.groupBy("ip_dst").agg(F.count(F.lit(1)).alias("volume"))
    band = (F.log10("volume") / F.log10(F.lit(float(base)))).cast("int")
    return volumes.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("clients"), F.sum("volume").alias("rows"))


# Reference SQL (DuckDB).  {clean} is the clean-records query, {number_unix_tstamp} a number test.
PASSIVE_DNS_SQL = """
WITH v AS (SELECT l.*, row_number() OVER () AS row_id FROM dns_log l
           WHERE frame_time NOT IN ('', '-') AND ip_dst NOT IN ('', '-')
             AND dns_qry_name NOT IN ('', '-', '(empty)') AND unix_tstamp IS NOT NULL AND frame_len IS NOT NULL
             AND (coalesce(dns_qry_class NOT IN ('', '-'), false)
                  OR dns_qry_type IS NOT NULL OR dns_qry_rcode IS NOT NULL)
             AND dns_a <> ''),
a AS (SELECT *, CASE WHEN json_valid(dns_a) AND json_type(dns_a) = 'ARRAY'
                     THEN json_extract_string(dns_a, '$[*]') ELSE [dns_a] END AS answers FROM v),
p AS (SELECT DISTINCT row_id, regexp_replace(translate(dns_qry_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                       'abcdefghijklmnopqrstuvwxyz'), '\\.+$', '') AS name,
             unnest(answers) AS address, ip_dst,
             CASE WHEN {number_unix_tstamp} THEN CAST(unix_tstamp AS DOUBLE) END AS seen FROM a)
SELECT name, address, count(*) AS rows, count(DISTINCT ip_dst) AS clients, min(seen) AS first_seen,
       max(seen) AS last_seen
FROM p WHERE address <> '' GROUP BY name, address"""

BEACON_SUSPECTS_SQL = """
WITH t AS (SELECT DISTINCT ip_dst, dns_qry_name, CAST(unix_tstamp AS DOUBLE) AS t FROM ({clean})
           WHERE {number_unix_tstamp}),
g AS (SELECT *, t - lag(t) OVER (PARTITION BY ip_dst, dns_qry_name ORDER BY t) AS gap FROM t)
SELECT ip_dst, dns_qry_name, count(*) AS lookups, avg(gap) AS mean_gap, stddev_pop(gap) / avg(gap) AS spread
FROM g GROUP BY ip_dst, dns_qry_name HAVING count(gap) >= 10"""

CLIENT_VOLUME_BANDS_SQL = """
WITH v AS (SELECT ip_dst, count(*) AS volume FROM ({clean}) GROUP BY ip_dst)
SELECT CAST(trunc(log10(volume) / log10(5)) AS INTEGER) AS band, count(*) AS clients,
       CAST(sum(volume) AS BIGINT) AS rows FROM v GROUP BY 1"""
