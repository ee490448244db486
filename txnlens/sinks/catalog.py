"""Publishing named views in the Spark catalog for dashboards and SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PUBLISHED_SCHEMA = "view_name string, row_count bigint, published boolean"


def publish_views(spark: SparkSession, views: dict[str, DataFrame]) -> DataFrame:
    """Create or replace each view under its name, stopping at the first failure.

    Returns (view_name, row_count, published); row_count is what the view returns when
    queried now.  Views are session temporary views: they replace older definitions and
    stay valid while the session lives.
    """
    rows = []
    for name, df in views.items():
        try:
            df.createOrReplaceTempView(name)
            rows.append((name, spark.table(name).count(), True))
        except Exception:
            rows.append((name, None, False))
            break
    return spark.createDataFrame(rows, PUBLISHED_SCHEMA)
