"""Domain feature jobs: popular-domain set, domain split, class, entropy, stats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dnsrare.functions.domains import (
    DOMAIN_PARTS_SQL,
    ENTROPY_SQL,
    domain_class,
    name_labels,
    split_labels,
    string_entropy,
    subdomain_length,
    url_host,
)
from dnsrare.operators.joins import broadcast_if_small

# Average bytes of one popular-domain row, for the broadcast size check.
_POPULAR_ROW_BYTES = 64


def popular_domains(top_domains: DataFrame) -> DataFrame:
    """Distinct first labels of the ranked host list (nothing trimmed or folded)."""
    return (
        top_domains.filter(F.col("host").isNotNull())
        .select(F.substring_index("host", ".", 1).alias("domain"))
        .distinct()
    )


def _popular_lookup(popular: DataFrame | None) -> DataFrame | None:
    if popular is None:
        return None
    lookup = popular.select(F.col("domain").alias("_popular_domain")).distinct().cache()
    return broadcast_if_small(lookup, lookup.count(), _POPULAR_ROW_BYTES)


def add_domain_features(df: DataFrame, popular: DataFrame | None, user_domain: str | None,
                        name_col: str = "dns_qry_name") -> DataFrame:
    """Add domain, subdomain, top_domain, subdomain_length, subdomain_entropy and num_periods.

    The popular-domain set is a fixed-size list; it is broadcast after its
    size is checked, so the lookup never shuffles the records.
    """
    labels = name_labels(name_col)
    with_labels = df.withColumn("_labels", labels)
    domain, subdomain = split_labels("_labels")
    out = (
        with_labels.withColumn("domain", domain)
        .withColumn("subdomain", subdomain)
        .withColumn("num_periods", F.size("_labels").cast("int"))
        .drop("_labels")
    )
    lookup = _popular_lookup(popular)
    if lookup is not None:
        out = out.join(lookup, out["domain"] == lookup["_popular_domain"], "left")
        flag = F.col("_popular_domain").isNotNull()
    else:
        flag = F.lit(False)
    out = out.withColumn("top_domain", domain_class("domain", flag, user_domain))
    if lookup is not None:
        out = out.drop("_popular_domain")
    return (
        out.withColumn("subdomain_length", subdomain_length("subdomain"))
        .withColumn("subdomain_entropy", string_entropy("subdomain"))
    )


def domain_split(clean: DataFrame) -> DataFrame:
    """id, dns_qry_name, domain, subdomain for every clean record."""
    labels = name_labels("dns_qry_name")
    domain, subdomain = split_labels("_labels")
    return (
        clean.select("id", "dns_qry_name", labels.alias("_labels"))
        .select("id", "dns_qry_name", domain.alias("domain"), subdomain.alias("subdomain"))
    )


def domain_class_table(clean: DataFrame, popular: DataFrame, user_domain: str | None) -> DataFrame:
    """id, domain, top_domain for every clean record."""
    feats = add_domain_features(clean.select("id", "dns_qry_name"), popular, user_domain)
    return feats.select("id", "domain", "top_domain")


def subdomain_entropy(clean: DataFrame) -> DataFrame:
    """id, subdomain, subdomain_entropy for every clean record."""
    return domain_split(clean).select(
        "id", "subdomain", string_entropy("subdomain").alias("subdomain_entropy")
    )


DOMAIN_STATS_COLUMNS = (
    "id", "ip_dst", "dns_qry_name", "domain", "top_domain", "subdomain",
    "subdomain_length", "subdomain_entropy", "num_periods",
)


def domain_stats(clean: DataFrame, popular: DataFrame, user_domain: str | None) -> DataFrame:
    """The per-record domain feature table the words are built from."""
    feats = add_domain_features(clean.select("id", "ip_dst", "dns_qry_name"), popular, user_domain)
    return feats.select(*DOMAIN_STATS_COLUMNS)


def page_host_domains(pages: DataFrame, popular: DataFrame, user_domain: str | None) -> DataFrame:
    """Domain features of the hosts of crawled pages (null host gives 'None', 'None')."""
    hosts = pages.select("page_id", url_host("url").alias("host"))
    feats = add_domain_features(hosts, popular, user_domain, name_col="host")
    return feats.select("page_id", "host", "domain", "subdomain", "top_domain", "subdomain_entropy")


POPULAR_DOMAINS_SQL = """
SELECT DISTINCT split_part(host, '.', 1) AS domain FROM top_domains WHERE host IS NOT NULL"""


DOMAIN_SPLIT_SQL = (
    "SELECT id, dns_qry_name, domain, subdomain FROM ("
    + DOMAIN_PARTS_SQL.format(name="dns_qry_name", source="({clean})")
    + ")"
)

SUBDOMAIN_ENTROPY_SQL = (
    "SELECT id, subdomain, " + ENTROPY_SQL.format(text="subdomain") + " AS subdomain_entropy FROM ("
    + DOMAIN_PARTS_SQL.format(name="dns_qry_name", source="({clean})") + ")"
)

DOMAIN_STATS_SQL = (
    "SELECT id, ip_dst, dns_qry_name, domain, "
    "CAST(CASE WHEN domain = 'norvane' THEN 2 WHEN domain IN (SELECT domain FROM (" + POPULAR_DOMAINS_SQL
    + ")) THEN 1 ELSE 0 END AS INTEGER) AS top_domain, subdomain, "
    "CAST(CASE WHEN subdomain = 'None' THEN 0 ELSE length(subdomain) END AS INTEGER) AS subdomain_length, "
    + ENTROPY_SQL.format(text="subdomain") + " AS subdomain_entropy, num_periods FROM ("
    + DOMAIN_PARTS_SQL.format(name="dns_qry_name", source="({clean})") + ")"
)
