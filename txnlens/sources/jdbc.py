"""Reading transaction tables from a relational database over JDBC.

``read_query`` pushes an arbitrary SQL query to the database.  ``read_partitioned`` reads a
whole table in parallel ranges of a numeric column; unlike Spark's ``lowerBound`` /
``upperBound`` stride, the ranges here are explicit predicates that together cover every row
exactly once -- including rows whose column is null or outside the bounds -- so the bounds
only shape the parallelism, never the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The result of ``query`` run by the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def range_predicates(column: str, lower: int, upper: int, partitions: int) -> list[str]:
    """WHERE clauses splitting ``[lower, upper)`` into ``partitions`` ranges plus the rest.

    The first range also takes values below ``lower`` and nulls; the last takes values at or
    above ``upper``.  Every row matches exactly one clause.
    """
    if partitions < 1 or upper <= lower:
        return ["1=1"]
    step = (upper - lower) / partitions
    cuts = [lower + round(step * i) for i in range(1, partitions)]
    cuts = sorted(set(c for c in cuts if lower < c < upper))
    preds = []
    edges = [None, *cuts, None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        if lo is None and hi is None:
            preds.append("1=1")
        elif lo is None:
            preds.append(f"({column} < {hi} OR {column} IS NULL)")
        elif hi is None:
            preds.append(f"{column} >= {lo}")
        else:
            preds.append(f"({column} >= {lo} AND {column} < {hi})")
    return preds


def read_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int = 0,
    upper: int = 24,
    partitions: int = 4,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A whole table read in ``partitions`` parallel ranges of ``column``."""
    return spark.read.jdbc(url, table, predicates=range_predicates(column, lower, upper, partitions), properties=properties or {})
