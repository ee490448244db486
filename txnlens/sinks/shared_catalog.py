"""A stored table and dashboard views in the catalog, readable from every session.

Views that belong to one session vanish with it.  Here the table's files are written to a folder of
their own first; then one catalog change points the lasting table at them, and readers see the old
rows or the new ones, never a mixture.  The views are stored as SQL over that table, so they follow.

How long the table and views last is up to the catalog: with a metastore they outlive the application;
Spark's built-in catalog keeps them for all sessions of one application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COUNT = "count(*) AS transaction_count"
_FRAUD = "count(*) AS total_transactions, sum(CAST(fraud_flag AS INT)) AS fraud_transactions"
# Percent with two places, halves upwards, in whole numbers so that no division can move a half.
_RATE = "(CAST(20000 AS DECIMAL(20, 0)) * sum(CAST(fraud_flag AS INT)) + count(fraud_flag)) DIV nullif(2 * count(fraud_flag), 0) / 100D"

#: Each view's keys and the measures it shows of every group of keys.
SHARED_VIEWS = {
    "peak_hours": (("hour_of_day",), _COUNT),
    "day_of_week_trends": (("day_of_week",), _COUNT),
    "fraud_transaction_type": (("transaction_type",), _FRAUD),
    "fraud_merchant_category": (("merchant_category",), _FRAUD),
    "sender_state_transactions": (("sender_state",), _COUNT),
    "device_network_usage": (
        ("device_type", "network_type"),
        f"count(*) AS total_transactions, sum(CAST(fraud_flag AS INT)) AS total_frauds, {_RATE} AS fraud_rate_percentage",
    ),
}


def save_shared_table(table: DataFrame, name: str, path: str) -> None:
    """Write ``table`` to the new folder ``path`` and let the catalog table ``name`` show it."""
    spark = table.sparkSession
    table.write.mode("errorifexists").parquet(path)
    if spark.catalog.tableExists(name) and spark.table(name).schema == table.schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema)
    spark.sql(f"DROP TABLE IF EXISTS {name}")  # the table is external: its files stay
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{path}'")


def refresh_shared_dashboards(table: DataFrame, out_dir: str, database: str = "dashboards", name: str = "transactions") -> None:
    """Save ``table`` under ``out_dir`` as ``database.name`` and publish the six views over it."""
    spark = table.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    save_shared_table(table, f"{database}.{name}", f"{out_dir}/{name}")
    for view, (keys, measures) in SHARED_VIEWS.items():
        keys = ", ".join(keys)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS SELECT {keys}, {measures} FROM {database}.{name} GROUP BY {keys}")


def read_shared_dashboards(spark: SparkSession, out_dir: str, database: str = "dashboards") -> DataFrame:
    """What a session of its own reads from the views, in long form: view_name, key_1, key_2, measure, value.

    The rows are written to ``out_dir/read``, so that a later refresh does not change them.
    """
    reader = spark.newSession()
    parts = []
    for view, (keys, _) in SHARED_VIEWS.items():
        rows = reader.table(f"{database}.{view}")
        text = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")]
        measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in rows.columns if c not in keys]
        parts.append(rows.select(F.lit(view).alias("view_name"), text[0].alias("key_1"), text[1].alias("key_2"), F.inline(F.array(*measures))))
    long = parts[0]
    for part in parts[1:]:
        long = long.unionByName(part)
    long.write.mode("overwrite").parquet(f"{out_dir}/read")
    return spark.read.schema(long.schema).parquet(f"{out_dir}/read")
