"""Analyst feedback files: tab-separated, one header line, columns by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnsrare.schema import FEEDBACK_SCHEMA


def read_feedback_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Feedback rows read by position into 18 string columns.

    No quoting is honoured, an empty field reads as null, and a path that
    does not exist means no feedback (zero rows), not an error.
    """
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], FEEDBACK_SCHEMA)
    return (
        spark.read.schema(FEEDBACK_SCHEMA)
        .option("sep", "\t").option("header", True).option("quote", "\u0000")
        .option("escape", "\u0000").option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
