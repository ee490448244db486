"""Session-level helpers: where jobs keep intermediate tables and outputs.

Jobs never use a machine-local temporary folder.  Intermediate tables, checkpoints and job
outputs live under the folder the cluster names in ``spark.checkpoint.dir``; when a session
on a single machine has none (a notebook or a unit test), one is derived from the SQL warehouse
folder and set on the session.  On a cluster the setting is required.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and staged tables, setting one if unset."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        if not spark.conf.get("spark.master", "local").split("[")[0] == "local":
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = warehouse.rstrip("/") + "/_txnlens"
        spark.conf.set(_CHECKPOINT_KEY, root)
    try:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    except Exception:  # Spark Connect sessions have no SparkContext
        pass
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"


def read_if_present(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written yet; other errors are raised."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


@contextmanager
def arrow_batches(spark: SparkSession, size: str) -> Iterator[None]:
    """Rows reach Python in batches of at most ``size`` (such as ``8m``) in jobs that run inside the block."""
    before = spark.conf.getAll.get(_BATCH_KEY)
    spark.conf.set(_BATCH_KEY, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_BATCH_KEY)
        else:
            spark.conf.set(_BATCH_KEY, before)


def bound_arrow_batches(spark: SparkSession, size: str = "8m") -> None:
    """From now on rows reach Python in batches of at most ``size``, unless the session has a size of its own.

    Spark's default holds all texts of a task at once, in the executor and again in its Python worker.
    The setting stays, because a DataFrame that an operator returns runs later.
    """
    if _BATCH_KEY not in spark.conf.getAll:
        spark.conf.set(_BATCH_KEY, size)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back.

    Cuts the lineage of a long plan that is read several times (statistics passes, then a
    filter), survives the loss of executors because the files sit in shared storage, and
    lets later passes read only the columns they need.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
