"""Readers of flat DNS records: JSON lines and Parquet, with a schema check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dnsrare.schema import DNS_ALL_COLUMNS, DNS_RECORD_COLUMNS, DNS_RECORD_SCHEMA

_DAMAGED = "_damaged_line"


class SchemaError(ValueError):
    """A table lacks columns of the DNS record schema or has them mistyped."""


def read_dns_json(spark: SparkSession, path: str, require_rows: bool = True, quarantine: str | None = None) -> DataFrame:
    """DNS records from JSON lines, every field declared as a string.

    A declared string schema keeps bare JSON numbers as their digits and
    absent keys as null; nothing is inferred.  Empty input is an error.

    A line that is no JSON, as an export leaves it when it is cut off, never
    becomes a record: it fails the read, or goes to the text files of the folder
    ``quarantine`` as it is, where one is named.
    """
    if quarantine is None:
        df = spark.read.schema(DNS_RECORD_SCHEMA).option("mode", "FAILFAST").option(
            "allowNumericLeadingZeros", True).json(path)
    else:
        schema = T.StructType([*DNS_RECORD_SCHEMA.fields, T.StructField(_DAMAGED, T.StringType())])
        lines = spark.read.text(path).filter(F.trim("value") != "").select("value", F.from_json("value", schema, {
            "columnNameOfCorruptRecord": _DAMAGED, "allowNumericLeadingZeros": "true"}).alias("record"))
        damaged = F.col("record").isNull() | F.col(f"record.{_DAMAGED}").isNotNull()
        lines.filter(damaged).select("value").write.mode("append").text(quarantine)
        df = lines.filter(~damaged).select("record.*").drop(_DAMAGED)
    if require_rows and df.isEmpty():
        raise ValueError(f"no DNS records in {path}")
    return df


def schema_problems(df: DataFrame, expected=DNS_RECORD_COLUMNS) -> list[tuple[str, str]]:
    """(column, problem) for each expected string column that is missing or
    not a string.  Names match exactly; extra columns and nullability are fine."""
    types = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for col in expected:
        if col not in types:
            problems.append((col, "missing"))
        elif not isinstance(types[col], T.StringType):
            problems.append((col, "type"))
    return problems


def schema_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column, problem) for every table, from schemas only (no data read)."""
    rows = [(name, col, problem) for name, df in tables.items()
            for col, problem in schema_problems(df)]
    return spark.createDataFrame(rows, "table_name string, column string, problem string")


def require_dns_schema(df: DataFrame, name: str = "input") -> DataFrame:
    """Stop with an error listing every problem when ``df`` does not fit the schema."""
    problems = schema_problems(df)
    if problems:
        listed = ", ".join(f"{c} ({p})" for c, p in problems)
        raise SchemaError(f"{name} does not fit the DNS record schema: {listed}")
    return df


def read_dns_parquet(spark: SparkSession, path: str) -> DataFrame:
    """DNS records from Parquet after the schema check; extra columns are dropped
    only when they are not DNS columns."""
    df = require_dns_schema(spark.read.parquet(path), path)
    keep = [c for c in DNS_ALL_COLUMNS if c in df.columns]
    return df.select(*keep)
