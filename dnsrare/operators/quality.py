"""Record validation: clean rows, quarantined invalid rows and corrupt rows.

A record is valid when it has a capture time, a client, a query name, a
time and a length (junk text still passes here), and at least one of class,
type or response code.  Valid records keep the ten input columns with
defaults for missing class, type and rcode.  Among clean records, those whose
time or length is not a plain decimal number cannot become a word; they are
corrupt and get the sentinel score -1.  Nothing is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsrare.functions.numbers import is_number
from dnsrare.schema import CLEAN_COLUMNS, CORRUPT_SCORE, MISSING_CODE, UNKNOWN_CLASS


def _present(name: str, *bad: str) -> Column:
    c = F.col(name)
    return c.isNotNull() & ~c.isin(*bad)


def is_valid() -> Column:
    """Validity of a DNS record; never null, so valid and invalid rows partition the input."""
    rule = (
        _present("frame_time", "", "-")
        & _present("ip_dst", "", "-")
        & _present("dns_qry_name", "", "-", "(empty)")
        & F.col("unix_tstamp").isNotNull()
        & F.col("frame_len").isNotNull()
        & (
            _present("dns_qry_class", "", "-")
            | F.col("dns_qry_type").isNotNull()
            | F.col("dns_qry_rcode").isNotNull()
        )
    )
    return F.coalesce(rule, F.lit(False))


def is_corrupt() -> Column:
    """A clean record whose time or length is not a plain decimal number."""
    return ~(is_number("unix_tstamp") & is_number("frame_len"))


def fill_defaults(df: DataFrame) -> DataFrame:
    """Null class becomes 'unknown'; null type or rcode becomes '-1'; '' stays ''."""
    return df.fillna({"dns_qry_class": UNKNOWN_CLASS, "dns_qry_type": MISSING_CODE,
                      "dns_qry_rcode": MISSING_CODE})


def clean_records(records: DataFrame) -> DataFrame:
    """Valid records with the ten input columns and defaults; repeats kept."""
    return fill_defaults(records.filter(is_valid()).select(*CLEAN_COLUMNS))


def invalid_records(records: DataFrame) -> DataFrame:
    """Records failing validation, unchanged, with the ten input columns."""
    return records.filter(~is_valid()).select(*CLEAN_COLUMNS)


def corrupt_records(clean: DataFrame) -> DataFrame:
    """(id, dns_score = -1) for clean records that cannot become a word."""
    return clean.filter(is_corrupt()).select(
        "id", F.lit(CORRUPT_SCORE).alias("dns_score")
    )


def _count_columns() -> list[Column]:
    valid = is_valid()
    corrupt = valid & is_corrupt()
    return [
        F.count(F.lit(1)).alias("total"),
        F.count_if(valid).alias("clean"),
        F.count_if(~valid).alias("invalid"),
        F.count_if(corrupt).alias("corrupt"),
    ]


def reject_counts(records: DataFrame) -> DataFrame:
    """One row: total, clean, invalid and corrupt records, counted in one pass."""
    return records.agg(*_count_columns())


def index_quality_summary(records: DataFrame) -> DataFrame:
    """Per capture index: total, clean, invalid and corrupt records (partial aggregation)."""
    return records.groupBy("index").agg(*_count_columns())


# Reference SQL of the jobs above, for DuckDB over the dns_log view.
VALID_RULE_SQL = """(
    frame_time IS NOT NULL AND frame_time NOT IN ('', '-')
    AND ip_dst IS NOT NULL AND ip_dst NOT IN ('', '-')
    AND dns_qry_name IS NOT NULL AND dns_qry_name NOT IN ('', '-', '(empty)')
    AND unix_tstamp IS NOT NULL AND frame_len IS NOT NULL
    AND ((dns_qry_class IS NOT NULL AND dns_qry_class NOT IN ('', '-'))
         OR dns_qry_type IS NOT NULL OR dns_qry_rcode IS NOT NULL))"""

NUMBER_RULE_SQL = "regexp_full_match(coalesce({c}, ''), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')"

CLEAN_RECORDS_SQL = f"""
SELECT id, index, frame_time, unix_tstamp, frame_len, ip_dst, dns_qry_name,
       coalesce(dns_qry_class, 'unknown') AS dns_qry_class,
       coalesce(dns_qry_type, '-1') AS dns_qry_type,
       coalesce(dns_qry_rcode, '-1') AS dns_qry_rcode
FROM dns_log WHERE {VALID_RULE_SQL}"""

INVALID_RECORDS_SQL = f"""
SELECT id, index, frame_time, unix_tstamp, frame_len, ip_dst, dns_qry_name,
       dns_qry_class, dns_qry_type, dns_qry_rcode
FROM dns_log WHERE NOT {VALID_RULE_SQL}"""

_CORRUPT_RULE_SQL = (
    f"NOT ({NUMBER_RULE_SQL.format(c='unix_tstamp')} AND {NUMBER_RULE_SQL.format(c='frame_len')})"
)

CORRUPT_RECORDS_SQL = f"""
SELECT id, CAST(-1.0 AS DOUBLE) AS dns_score
FROM dns_log WHERE {VALID_RULE_SQL} AND {_CORRUPT_RULE_SQL}"""

_COUNTS_SQL = f"""count(*) AS total,
       count(*) FILTER (WHERE {VALID_RULE_SQL}) AS clean,
       count(*) FILTER (WHERE NOT {VALID_RULE_SQL}) AS invalid,
       count(*) FILTER (WHERE {VALID_RULE_SQL} AND {_CORRUPT_RULE_SQL}) AS corrupt"""

REJECT_COUNTS_SQL = f"SELECT {_COUNTS_SQL} FROM dns_log"

INDEX_QUALITY_SUMMARY_SQL = f"SELECT index, {_COUNTS_SQL} FROM dns_log GROUP BY index"

# Whether {c} is a plain decimal number, in DuckDB.
NUMBER_SQL = "coalesce(regexp_full_match({c}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)'), false)"
