"""Filling the shared placeholders of the reference SQL kept beside each job.

Reference SQL is written for DuckDB over the input tables registered as
views under their names.  Templates share three building blocks: the
clean-records query, the plain-number test of a column and the clean
records with their domain parts.
"""

from __future__ import annotations

from dnsrare.functions.domains import DOMAIN_PARTS_SQL, ENTROPY_SQL
from dnsrare.operators.feedback import FEEDBACK_BENIGN_SQL
from dnsrare.operators.quality import CLEAN_RECORDS_SQL, NUMBER_SQL
from dnsrare.operators.quantiles import FEATURE_CUTS_SQL

# Training rows with their id and origin, for word-level references.
LABELLED_ROWS_SQL = (
    "SELECT id, 'record' AS origin, frame_time, unix_tstamp, frame_len, ip_dst, dns_qry_name, "
    "dns_qry_class, dns_qry_type, dns_qry_rcode, CAST(1 AS BIGINT) AS weight FROM (" + CLEAN_RECORDS_SQL
    + ") UNION ALL SELECT NULL, 'feedback', frame_time, unix_tstamp, frame_len, ip_dst, dns_qry_name, "
    "dns_qry_class, dns_qry_type, dns_qry_rcode, weight FROM (" + FEEDBACK_BENIGN_SQL + ")"
)

# Clean records (weight 1) followed by weighted benign feedback.
TRAINING_ROWS_SQL = (
    "SELECT frame_time, unix_tstamp, frame_len, ip_dst, dns_qry_name, dns_qry_class, dns_qry_type, "
    "dns_qry_rcode, CAST(1 AS BIGINT) AS weight FROM (" + CLEAN_RECORDS_SQL + ") UNION ALL "
    "SELECT frame_time, unix_tstamp, frame_len, ip_dst, dns_qry_name, dns_qry_class, dns_qry_type, "
    "dns_qry_rcode, weight FROM (" + FEEDBACK_BENIGN_SQL + ")"
)


def _stats(rows: str) -> str:
    """Domain features of ``rows`` (a query with dns_qry_name and weight)."""
    parts = DOMAIN_PARTS_SQL.format(name="dns_qry_name", source="(" + rows + ")")
    return (
        "SELECT *, CAST(CASE WHEN subdomain = 'None' THEN 0 ELSE length(subdomain) END AS INTEGER) "
        "AS subdomain_length, " + ENTROPY_SQL.format(text="subdomain") + " AS subdomain_entropy FROM ("
        + parts + ")"
    )


def render(template: str) -> str:
    """The template with its shared blocks filled: {clean}, {number_frame_len},
    {number_unix_tstamp}, {parts}, {rows} (training rows), {stats} (clean
    records' domain features), {training_stats} (training rows' features)
    {benign} (weighted benign feedback), {labelled_stats} (training rows with
    id and origin, with features) and {feature_cuts} (the model's cuts)."""
    parts = DOMAIN_PARTS_SQL.format(name="dns_qry_name", source="(" + CLEAN_RECORDS_SQL + ")")
    clean_weighted = "SELECT *, CAST(1 AS BIGINT) AS weight FROM (" + CLEAN_RECORDS_SQL + ")"
    return template.format(
        clean=CLEAN_RECORDS_SQL,
        number_frame_len=NUMBER_SQL.format(c="frame_len"),
        number_unix_tstamp=NUMBER_SQL.format(c="unix_tstamp"),
        parts=parts,
        rows=TRAINING_ROWS_SQL,
        stats=_stats(clean_weighted),
        training_stats=_stats(TRAINING_ROWS_SQL),
        benign=FEEDBACK_BENIGN_SQL,
        labelled_stats=_stats(LABELLED_ROWS_SQL),
        feature_cuts=render(FEATURE_CUTS_SQL) if "{feature_cuts}" in template else "",
    )
