"""Writing tables to a relational database over JDBC, in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Spark save modes for the three ways of loading a table.
IF_EXISTS_MODES = {"fail": "errorifexists", "replace": "overwrite", "append": "append"}


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    if_exists: str = "replace",
    batch_size: int = 10_000,
    properties: dict[str, str] | None = None,
) -> None:
    """Load ``df`` into ``table``: fail if it exists, replace it, or append to it.

    Each task inserts its rows in batches of ``batch_size``.  A retried task may insert its
    rows twice on append; use replace, or a staging table, where that matters.
    """
    writer = df.write.mode(IF_EXISTS_MODES[if_exists]).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.jdbc(url, table)
