"""A stored table that keeps all its versions, each readable and restorable by its number.

A version's rows are written to a folder of their own; only then does a marker give them the next
number.  A change that fails leaves no marker, so the current version stays as it was.  Restoring adds
a marker for rows that are there already and copies nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnlens.runtime import read_if_present


@dataclass
class VersionedTable:
    """All versions of one table under ``path``; one writer at a time."""

    spark: SparkSession
    path: str
    schema: StructType

    def _markers(self) -> dict[int, str]:
        found = read_if_present(self.spark, f"{self.path}/markers")
        return {r["version"]: r["folder"] for r in found.collect()} if found else {}

    @property
    def current(self) -> int:
        """The newest version's number, 0 before the first."""
        return max(self._markers(), default=0)

    def _publish(self, folder: str) -> int:
        version = self.current + 1
        marker = self.spark.range(1, numPartitions=1).select(F.lit(version).alias("version"), F.lit(folder).alias("folder"))
        marker.write.mode("append").parquet(f"{self.path}/markers")
        return version

    def write(self, rows: DataFrame) -> int:
        """Store ``rows`` as the next version and return its number."""
        folder = uuid.uuid4().hex
        rows.select(*self.schema.names).write.parquet(f"{self.path}/rows/{folder}")
        return self._publish(folder)

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version, by default the current one."""
        markers = self._markers()
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/rows/{markers[version or max(markers)]}")

    def restore(self, version: int) -> int:
        """Make an earlier version's rows current again, under the next number."""
        return self._publish(self._markers()[version])

    def changes(self, version: int) -> DataFrame:
        """Distinct rows that ``version`` and the one before hold in different numbers.

        change is ``added`` or ``removed``, copies by how many.  Both versions are counted in one
        grouped aggregate, so rows with many copies are combined before the shuffle.
        """
        after = self.read(version).withColumn("_copies", F.lit(1))
        before = self.read(version - 1).withColumn("_copies", F.lit(-1))
        counts = after.unionByName(before).groupBy(*self.schema.names).agg(F.sum("_copies").alias("_copies")).where("_copies != 0")
        change = F.when(F.col("_copies") > 0, "added").otherwise("removed")
        return counts.select(F.lit(version).alias("version"), change.alias("change"), F.abs("_copies").alias("copies"), *self.schema.names)
