"""Schemas, column lists and sentinels of the DNS analysis."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a flat DNS record as exported from the capture index.
DNS_RECORD_COLUMNS = (
    "id", "index", "frame_time", "unix_tstamp", "frame_len", "ip_dst", "dns_qry_name",
    "dns_qry_class", "dns_qry_type", "dns_qry_rcode", "ip_src", "dns_a",
)
# Two more columns the export extracts; the analysis never uses them.
DNS_EXTRA_COLUMNS = ("dns_resp_type", "dns_qry_name_len")
DNS_ALL_COLUMNS = DNS_RECORD_COLUMNS + DNS_EXTRA_COLUMNS

# The ten columns kept by cleaning.
CLEAN_COLUMNS = DNS_RECORD_COLUMNS[:10]

# The eight record columns the model reads, in the order of training rows.
MODEL_COLUMNS = (
    "frame_time", "unix_tstamp", "frame_len", "ip_dst", "dns_qry_name",
    "dns_qry_class", "dns_qry_type", "dns_qry_rcode",
)

# Analyst feedback columns, in file position order.
FEEDBACK_COLUMNS = (
    "frame_time", "frame_len", "ip_dst", "dns_qry_name", "dns_qry_class", "dns_qry_type",
    "dns_qry_rcode", "score", "tld", "query_rep", "hh", "ip_sev", "dns_sev",
    "dns_qry_class_name", "dns_qry_type_name", "dns_qry_rcode_name", "network_context",
    "unix_tstamp",
)


def string_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


DNS_RECORD_SCHEMA = string_schema(DNS_ALL_COLUMNS)
FEEDBACK_SCHEMA = string_schema(FEEDBACK_COLUMNS)

# Sentinels.
WORD_ERROR = "word_error"     # a record whose time or length is not a number
CORRUPT_SCORE = -1.0          # its score
UNKNOWN_CLASS = "unknown"     # default for a missing query class
MISSING_CODE = "-1"           # default for a missing query type or response code

# Feature names of the five cut sets, in word order after the domain class.
FEATURES = ("frame_len", "unix_tstamp", "subdomain_length", "subdomain_entropy", "num_periods")
DECILE_FEATURES = ("frame_len", "unix_tstamp")
QUINTILE_FEATURES = ("subdomain_length", "subdomain_entropy", "num_periods")
# Levels written as decimal literals: 3 * 0.1 is not 0.3 in binary.
DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)
QUINTILES = (0.2, 0.4, 0.6, 0.8, 1.0)
