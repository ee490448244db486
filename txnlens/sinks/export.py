"""Export report tables as files and return a manifest of what was written."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from txnlens.sinks.files import WRITERS

MANIFEST_SCHEMA = "report string, format string, row_count bigint, status string"


def export_reports(
    spark: SparkSession,
    reports: dict[str, DataFrame],
    out_dir: str,
    formats: tuple[str, ...] = ("csv", "json"),
    parallelism: int = 8,
) -> DataFrame:
    """Write every report as ``<out_dir>/<format>/<report>`` and return the manifest.

    One row per (report, format): ``written``, ``skipped_empty`` for a report without rows
    (nothing is written), or ``unsupported_format``.  Reports are small aggregates; each is
    cached once, counted, then written in every format from the cache, and independent
    writes run as concurrent Spark jobs.
    """
    cached = {name: df.persist(StorageLevel.MEMORY_AND_DISK) for name, df in reports.items()}

    def run(name: str) -> list[tuple]:
        df = cached[name]
        n = df.count()
        out = []
        for fmt in formats:
            if fmt not in WRITERS:
                out.append((name, fmt, n, "unsupported_format"))
            elif n == 0:
                out.append((name, fmt, n, "skipped_empty"))
            else:
                WRITERS[fmt](df, f"{out_dir.rstrip('/')}/{fmt}/{name}")
                out.append((name, fmt, n, "written"))
        return out

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = list(pool.map(run, list(cached)))
    finally:
        for df in cached.values():
            df.unpersist()
    rows = [row for rs in results for row in rs]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)
