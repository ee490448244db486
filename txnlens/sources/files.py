"""File readers on shared storage: headed CSV, JSON records and Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pyspark.sql import functions as F

from txnlens.sinks.files import CSV_READ_OPTIONS, EMPTY_MARKER, JSON_OPTIONS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``name`` kept as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    *,
    multi_line: bool = True,
    encoding: str = "UTF-8",
) -> DataFrame:
    """A headed CSV folder or file, with the options the CSV writer here uses.

    With ``schema`` the values are typed on read; without it every column is text, so null
    tokens can be handled before casting.  ``multi_line`` keeps quoted line breaks inside
    their field; it reads each file in one task, so turn it off for large files known to have
    no quoted line breaks, which Spark then splits.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", multi_line).option("encoding", encoding)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(
        *[F.when(F.col(c) == EMPTY_MARKER, F.lit("")).otherwise(F.col(c)).alias(c) if c in text else F.col(c) for c in df.columns]
    )


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON Lines records written by ``write_json`` (one object per line; splittable)."""
    reader = spark.read.options(**JSON_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_document(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A JSON file holding one top-level array of records (or one object), read whole."""
    reader = spark.read.options(**JSON_OPTIONS).option("multiLine", True).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
