"""All reports kept up to date as CSV files land, reading only the new files.

Each refresh stores what its own files add: sums for every group of every report, and how often each
amount occurs.  Both can be added up, so the reports of everything landed so far come from these small
tables.  A refresh counts once its files are in the log, which is written last: one that stopped before
is done again in full, and its leftovers are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.operators import reports
from txnlens.operators.features import calendar_columns
from txnlens.operators.quantiles import exact_quantiles
from txnlens.runtime import read_if_present, stage
from txnlens.schema import STORED_CALENDAR_COLUMNS, STORED_SCHEMA
from txnlens.sources.landing_csv import bulk_load_landed_csv


def refresh_reports(lines: DataFrame, out_dir: str) -> int:
    """Take the files of ``lines`` that no earlier refresh has read into the stored sums.

    Returns the number of new files.  Rejected records go to ``out_dir/quarantine``.
    """
    spark = lines.sparkSession
    log = read_if_present(spark, f"{out_dir}/files")
    new = lines if log is None else lines.join(log.select("file_name"), "file_name", "left_anti")
    batch = uuid.uuid4().hex
    files = stage(new.select("file_name").distinct(), f"{out_dir}/work/{batch}/files")
    count = files.count()
    if not count:
        return 0
    rows, rejects = bulk_load_landed_csv(new)
    rejects.write.parquet(f"{out_dir}/quarantine/batch={batch}")
    calendar = calendar_columns(F.col("timestamp"))
    rows = stage(rows.withColumns({c: calendar[c] for c in STORED_CALENDAR_COLUMNS}), f"{out_dir}/work/{batch}/rows")
    reports.report_suite_aggregate(rows)[0].write.parquet(f"{out_dir}/groups/batch={batch}")
    rows.where("amount_inr is not null").groupBy("amount_inr").count().write.parquet(f"{out_dir}/amounts/batch={batch}")
    files.select("file_name", F.lit(batch).alias("batch")).write.mode("append").parquet(f"{out_dir}/files")
    return count


def _amount_distribution(amounts: DataFrame) -> DataFrame:
    """The amount report from each amount (``amount_inr``) and how often it occurs (``count``)."""
    quartiles = dict(zip(("25%", "50%", "75%"), exact_quantiles(amounts, "amount_inr", [0.25, 0.5, 0.75], weight="count"), strict=True))
    value, n = F.col("amount_inr").cast("double"), F.col("count")
    total = amounts.agg(F.coalesce(F.sum(n), F.lit(0)).alias("n"), F.sum(F.col("amount_inr") * n).cast("double").alias("sum"), F.min(value).alias("min"), F.max(value).alias("max"))
    total = total.withColumn("mean", F.try_divide("sum", "n"))
    squares = amounts.crossJoin(F.broadcast(total.select("mean"))).agg(F.sum(n * (value - F.col("mean")) ** 2).alias("squares"))
    found = {
        "count": F.col("n").cast("double"),
        "mean": F.col("mean"),
        "std": F.sqrt(F.try_divide("squares", F.col("n") - 1)),
        "min": F.col("min"),
        "max": F.col("max"),
    } | {label: F.lit(q).cast("double") for label, q in quartiles.items()}
    rows = F.array(*[F.struct(F.lit(label).alias("statistic"), found[label].alias("statistics")) for label in reports.DISTRIBUTION_LABELS])
    return total.crossJoin(F.broadcast(squares)).select(F.inline(rows))


def current_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every report over all files read so far, in the long form of ``report_suite_long``."""
    empty = spark.createDataFrame([], STORED_SCHEMA)
    sums, ids = reports.report_suite_aggregate(empty)
    counts = empty.groupBy("amount_inr").count()
    log = read_if_present(spark, f"{out_dir}/files")
    if log is not None:
        complete = F.broadcast(log.select("batch").distinct())  # one row for each refresh
        stored = lambda name, schema: spark.read.schema(f"{schema}, batch string").parquet(f"{out_dir}/{name}").join(complete, "batch", "left_semi").drop("batch")
        ddl = lambda df: ", ".join(f"`{n}` {t}" for n, t in df.dtypes)
        sums, counts = stored("groups", ddl(sums)), stored("amounts", ddl(counts))
    added = [c for c in sums.columns if c in reports.BASE_AGGREGATES]
    sums = sums.groupBy(*[c for c in sums.columns if c not in added]).agg(*[F.sum(c).alias(c) for c in added])
    counts = stage(counts.groupBy("amount_inr").agg(F.sum("count").alias("count")), f"{out_dir}/work/{uuid.uuid4().hex}/amounts")
    summary = reports.reports_from_suite(sums, {"fraud_summary": ids.pop("fraud_summary")})["fraud_summary"]
    return reports.long_form(sums, ids, summary, _amount_distribution(counts))
