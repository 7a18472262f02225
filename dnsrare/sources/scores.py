"""Reading published score files back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCORES_SCHEMA = "id string, dns_score double"


def read_scores_csv(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """All headerless id,dns_score part files of a result folder, in one read.

    An empty id was written as two quotes and stays apart from a null one.
    """
    return spark.read.schema(SCORES_SCHEMA).option("header", False).option("sep", delimiter).option(
        "nullValue", "\\N").csv(path)
