"""File sinks: published scores, quarantined rows, a single-file report."""

from __future__ import annotations

from pyspark.sql import DataFrame


# Ids are written as they are, with any white space around them.
_AS_IS = {"header": False, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_scores_csv(ranked: DataFrame, path: str, delimiter: str = ",") -> None:
    """Overwrite ``path`` with headerless id,dns_score CSV parts in rank order.

    The ranked frame is range-partitioned by the sort, so part files read in
    name order give the global order.
    """
    ranked.select("id", "dns_score").write.mode("overwrite").options(**_AS_IS).option(
        "sep", delimiter).csv(path)


def write_single_report(ranked: DataFrame, path: str, delimiter: str = ",") -> None:
    """One headerless CSV file of a bounded, ranked result (such as a top-k)."""
    (ranked.select("id", "dns_score").coalesce(1)
     .sortWithinPartitions("dns_score", "id")
     .write.mode("overwrite").options(**_AS_IS).option("sep", delimiter).csv(path))


def write_quarantine(rows: DataFrame, path: str) -> int:
    """Write rows as JSON lines to ``path`` when there are any; returns their count."""
    rows = rows.persist()
    try:
        n = rows.count()
        if n > 0:
            rows.write.mode("overwrite").json(path)
        return n
    finally:
        rows.unpersist()


def write_worklist(rows: DataFrame, path: str) -> None:
    """Write review rows as unquoted tab-separated files, each with one header line.

    Part files read in name order keep the order of the rows.
    """
    rows.write.mode("overwrite").options(
        header=True, sep="\t", emptyValue="", nullValue="", quote="\u0000", escape="\u0000",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
