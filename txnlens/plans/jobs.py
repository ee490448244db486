"""End-to-end batch jobs built from the operators, sources and sinks.

Each job takes DataFrames (or a landing table) and an output folder it owns, runs Spark
jobs, and returns DataFrames read back from what it wrote.  Folders given as arguments are
overwritten, never deleted.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from txnlens.operators import cleaning, features, quality, reports, views
from txnlens.operators.merge import rejected_updates, status_update_upsert
from txnlens.runtime import read_if_present
from txnlens.schema import RAW_RECORD_SCHEMA, STORED_CALENDAR_COLUMNS
from txnlens.sinks.catalog import publish_views
from txnlens.sinks.export import export_reports
from txnlens.sinks.files import write_csv, write_format, write_json, write_parquet
from txnlens.sinks.jdbc import write_table
from txnlens.sources.files import read_csv, read_json_records
from txnlens.sources.json_bodies import read_api_responses
from txnlens.sources.landing_csv import read_landed_csv

log = logging.getLogger(__name__)

# Columns of a cleaned and enriched table read from landed CSV, in order.
ENRICHED_COLUMNS = (
    *RAW_RECORD_SCHEMA.names,
    *STORED_CALENDAR_COLUMNS,
    "month",
    "quarter",
    "year",
    "amount_category",
    "log_amount",
    "age_group_interaction",
    "same_bank_transfer",
)

ENRICHED_SCHEMA = (
    "transaction_id string, timestamp timestamp_ntz, transaction_type string, merchant_category string, "
    "amount_inr double, transaction_status string, sender_age_group string, receiver_age_group string, "
    "sender_state string, sender_bank string, receiver_bank string, device_type string, network_type string, "
    "fraud_flag boolean, hour_of_day int, day_of_week string, is_weekend boolean, month int, quarter int, "
    "year int, amount_category string, log_amount double, age_group_interaction string, same_bank_transfer boolean"
)

AUDIT_SCHEMA = "run_id string, step string, record_count bigint, status string"


class PipelineFailed(RuntimeError):
    """A gate stopped the run."""


@dataclass
class StageAudit:
    """Collects (run_id, step, record_count, status) rows and appends them to a table."""

    spark: SparkSession
    path: str | None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    rows: list[tuple] = field(default_factory=list)

    def log(self, step: str, count: int, status: str = "SUCCESS") -> None:
        self.rows.append((self.run_id, step, int(count), status))
        log.info("run %s step %s: %s rows, %s", self.run_id, step, count, status)

    def frame(self) -> DataFrame:
        return self.spark.createDataFrame(self.rows, AUDIT_SCHEMA)

    def save(self) -> None:
        if self.path is not None and self.rows:
            self.frame().write.mode("append").parquet(self.path)


def clean_and_enrich(df: DataFrame, work_dir: str, *, clean: bool = True, amount_columns=None) -> DataFrame:
    """The cleaning chain then the derived features (or only the features)."""
    table = cleaning.clean_table(df, work_dir=work_dir, amount_columns=amount_columns).table if clean else df
    return features.derive_features(table)


def read_landing(lines: DataFrame, quarantine_dir: str | None = None) -> DataFrame:
    """Records of landed CSV files; malformed ones are written to ``quarantine_dir``."""
    rows, rejects = read_landed_csv(lines)
    if quarantine_dir is not None:
        rejects.write.mode("overwrite").parquet(quarantine_dir)
    return rows


def csv_format_convert(spark: SparkSession, lines: DataFrame, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Landed CSV records rewritten unchanged as parquet, json or csv, read back."""
    rows = read_landing(lines, f"{out_dir}/quarantine")
    path = f"{out_dir}/{fmt}"
    write_format(rows, path, fmt)
    if fmt == "csv":
        return read_csv(spark, path, RAW_RECORD_SCHEMA)
    if fmt == "json":
        return read_json_records(spark, path, RAW_RECORD_SCHEMA)
    return spark.read.schema(RAW_RECORD_SCHEMA).parquet(path)


def csv_clean_enrich_export(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Landed CSV cleaned and enriched, written as a headed CSV folder and read back."""
    rows = read_landing(lines, f"{out_dir}/quarantine")
    enriched = clean_and_enrich(rows, f"{out_dir}/work").select(*ENRICHED_COLUMNS)
    write_csv(enriched, f"{out_dir}/transformed")
    return read_csv(spark, f"{out_dir}/transformed", _schema(spark, ENRICHED_SCHEMA))


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def report_export_manifest(
    spark: SparkSession, table: DataFrame, out_dir: str, formats: tuple[str, ...] = ("csv", "json", "parquet")
) -> DataFrame:
    """All eighteen reports of ``table`` written in each format; returns the manifest.

    The grouped reports come from one fused scan (grouping sets) that is computed once.
    """
    return export_reports(spark, report_suite(table, f"{out_dir}/work/suite").reports(), f"{out_dir}/reports", formats)


@dataclass
class Suite:
    """What all reports of a table are made from, each part written once."""

    aggregate: DataFrame
    ids: dict[str, int]
    distribution: DataFrame | None

    def reports(self) -> dict[str, DataFrame]:
        """The eighteen reports by name."""
        out = reports.reports_from_suite(self.aggregate, self.ids)
        if self.distribution is not None:
            out["amount_distribution"] = self.distribution
        return {name: out[name] for name in reports.REPORT_NAMES if name in out}

    def long(self) -> DataFrame:
        """All reports in one table, as ``report_suite_long`` gives them."""
        grouped = {name: i for name, i in self.ids.items() if name != "fraud_summary"}
        return reports.long_form(self.aggregate, grouped, self.reports().get("fraud_summary"), self.distribution)


def report_suite(table: DataFrame, work_dir: str) -> Suite:
    """Aggregate ``table`` for all reports, the grouped ones in one scan, into ``work_dir``."""
    aggregate, ids = reports.report_suite_aggregate(table)
    distribution = _stage(reports.amount_distribution(table), f"{work_dir}/distribution") if "amount_inr" in table.columns else None
    return Suite(_stage(aggregate, f"{work_dir}/aggregate"), ids, distribution)


def csv_analyze_export_reports(spark: SparkSession, lines: DataFrame, out_dir: str, *, clean: bool = True) -> DataFrame:
    """Landed CSV (cleaned unless ``clean`` is off) enriched, reported and exported as CSV and JSON."""
    rows = read_landing(lines, f"{out_dir}/quarantine")
    table = clean_and_enrich(rows, f"{out_dir}/work", clean=clean)
    table = _stage(table, f"{out_dir}/enriched")
    return export_reports(spark, report_suite(table, f"{out_dir}/work/suite").reports(), f"{out_dir}/reports", ("csv", "json"))


def _stage(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def transform_then_analyze(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Clean and export, then analyse the export, which is cleaned a second time.

    In the second pass ``log_amount`` is an amount column too: its nulls become 0 and rows
    outside its own interquartile fences (after the amount filter) are dropped.  Derived
    columns are recomputed, then every report is returned in long form and exported.
    """
    exported = csv_clean_enrich_export(spark, lines, f"{out_dir}/transform")
    again = clean_and_enrich(exported, f"{out_dir}/analyze/work")
    again = _stage(again, f"{out_dir}/analyze/enriched")
    suite = report_suite(again, f"{out_dir}/analyze/work/suite")
    export_reports(spark, suite.reports(), f"{out_dir}/analyze/reports", ("csv", "json"))
    return suite.long()


@dataclass
class EtlRun:
    table: DataFrame | None
    audit: DataFrame
    manifest: DataFrame | None = None
    views: DataFrame | None = None
    validation: DataFrame | None = None


def etl_full_run(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    *,
    audit_path: str | None = None,
    jdbc_url: str | None = None,
    jdbc_table: str = "transactions",
    min_retention: float = 0.5,
    run_analysis: bool = True,
) -> EtlRun:
    """Read landed CSV, validate, clean, enrich, load, report, publish views, audit stages.

    Stops (and records a FAILED stage) on an empty extract or when fewer than
    ``min_retention`` of the rows survive cleaning.  The cleaned table is written as CSV
    (required) under ``out_dir/loaded`` and optionally replaces a database table, whose failure
    is recorded and does not end the run; reports are exported as CSV and JSON; the six dashboard views are published.  Audit rows are
    appended to ``audit_path`` (default ``out_dir/audit``), failed runs included.  An error in a
    stage is recorded as a FAILED stage too, and raised.
    """
    audit = StageAudit(spark, audit_path or f"{out_dir}/audit")
    step = "extraction"
    try:
        if read_landed_csv(lines)[0].isEmpty():  # before anything is written
            audit.log("extraction", 0, "FAILED")
            raise PipelineFailed("no rows extracted")
        raw = _stage(read_landing(lines, f"{out_dir}/quarantine"), f"{out_dir}/extracted")
        check = quality.validate_extract(raw).first()
        audit.log("extraction", check["row_count"])

        step = "transformation"
        enriched = clean_and_enrich(raw, f"{out_dir}/work").select(*ENRICHED_COLUMNS)
        enriched = _stage(enriched, f"{out_dir}/enriched")
        validation = _stage(quality.validate_transform(raw, enriched), f"{out_dir}/validation")
        verdict = validation.first()
        if verdict["retention_rate"] < min_retention or not verdict["validation_passed"]:
            audit.log("transformation", verdict["transformed_rows"], "FAILED")
            raise PipelineFailed(f"retention {verdict['retention_rate']:.3f} below {min_retention}")
        audit.log("transformation", verdict["transformed_rows"])

        step = "loading"
        write_csv(enriched, f"{out_dir}/loaded")
        loaded = read_csv(spark, f"{out_dir}/loaded", _schema(spark, ENRICHED_SCHEMA))
        if jdbc_url is not None:
            try:
                write_table(enriched, jdbc_url, jdbc_table, "replace")
                audit.log("database_load", loaded.count())
            except Exception:  # whatever the driver class or the database raises
                log.exception("table %s was not loaded; the run goes on with the CSV output", jdbc_table)
                audit.log("database_load", 0, "FAILED")
        load_check = quality.validate_load(loaded).first()
        audit.log("loading", load_check["row_count"], "SUCCESS" if load_check["passed"] else "FAILED")
        if not load_check["passed"]:
            raise PipelineFailed("loaded table failed validation")

        manifest, step = None, "analysis"
        if run_analysis:
            manifest = export_reports(spark, report_suite(enriched, f"{out_dir}/work/suite").reports(), f"{out_dir}/reports", ("csv", "json"))
            statuses = {r["status"] for r in manifest.select("status").distinct().collect()}
            produced = manifest.select("report").distinct().count() == len(reports.REPORT_NAMES)
            audit.log("analysis", 0, "SUCCESS" if produced and statuses <= {"written", "skipped_empty"} else "PARTIAL")
        published = publish_views(spark, {name: fn(enriched) for name, fn in views.DASHBOARD_VIEWS.items()})
        return EtlRun(table=loaded, audit=audit.frame(), manifest=manifest, views=published, validation=validation)
    except PipelineFailed:
        return EtlRun(table=None, audit=audit.frame())
    except Exception:
        audit.log(step, 0, "FAILED")
        raise
    finally:
        audit.save()


def sql_profile_and_cleanup(spark: SparkSession, table: DataFrame, out_dir: str) -> DataFrame:
    """Profile the stored table, then delete repeated ids, zero missing amounts, drop missing keys.

    The four profiles are written first (on the unchanged table); the cleaned result then
    replaces the stored copy under ``out_dir/table`` and is returned as read back.
    """
    profiles = {
        "completeness": quality.profile_completeness(table),
        "repeated_ids": quality.profile_repeated_ids(table),
        "amount_range": quality.profile_amount_range(table),
        "time_range": quality.profile_time_range(table),
    }
    for name, df in profiles.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/profiles/{name}")
    result = cleaning.drop_null_keys(cleaning.fill_amount_zero(cleaning.drop_repeated_ids(table), ["amount_inr"]))
    result.write.mode("overwrite").parquet(f"{out_dir}/table")
    return spark.read.schema(table.schema).parquet(f"{out_dir}/table")


def dashboard_views_publish(spark: SparkSession, table: DataFrame) -> DataFrame:
    """Publish the six dashboard views over ``table``; returns (view_name, row_count, published)."""
    return publish_views(spark, {name: fn(table) for name, fn in views.DASHBOARD_VIEWS.items()})


def quality_gated_load(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the quality checks; write and return the cleaned table only if all pass."""
    checks = quality.quality_gate(raw)
    checks.write.mode("overwrite").parquet(f"{out_dir}/checks")
    passed = spark.read.parquet(f"{out_dir}/checks").agg(F.bool_and("passed")).first()[0]
    if not passed:
        typed = {"timestamp": "timestamp_ntz", "fraud_flag": "boolean"}
        return raw.limit(0).select(*[F.lit(None).cast(typed[c]).alias(c) if c in typed else c for c in raw.columns])
    cleaned = cleaning.clean_table(raw, work_dir=f"{out_dir}/work").table
    cleaned.write.mode("overwrite").parquet(f"{out_dir}/cleaned")
    return spark.read.schema(cleaned.schema).parquet(f"{out_dir}/cleaned")


def cleaned_table_partitioned_write(spark: SparkSession, table: DataFrame, out_dir: str, ranges: int | None = None) -> DataFrame:
    """The enriched table written as Parquet partitioned by year and month, read back.

    Rows are range-partitioned on (year, month, timestamp) before writing: each task writes
    a contiguous slice of time, so a task opens one or two partition folders instead of all
    of them, a busy month is spread over many tasks, and files come out evenly sized.
    """
    enriched = features.derive_features(table)
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    laid_out = enriched.repartitionByRange(n, "year", "month", "timestamp")
    path = f"{out_dir}/enriched"
    write_parquet(laid_out, path, partition_by=("year", "month"))
    back = spark.read.schema(enriched.schema).parquet(path)
    return back.select(*enriched.columns)


def export_csv_json(spark: SparkSession, table: DataFrame, out_dir: str) -> DataFrame:
    """The table written as a headed CSV folder and as JSON records; both read back, tagged."""
    write_csv(table, f"{out_dir}/csv")
    write_json(table, f"{out_dir}/json")
    csv_back = read_csv(spark, f"{out_dir}/csv", table.schema).withColumn("format", F.lit("csv"))
    json_back = read_json_records(spark, f"{out_dir}/json", table.schema).withColumn("format", F.lit("json"))
    return csv_back.unionByName(json_back)


def status_update_upsert_job(spark: SparkSession, table: DataFrame, updates: DataFrame, out_dir: str) -> DataFrame:
    """Merge status changes into the stored table and replace it atomically.

    Rejected changes go to ``out_dir/rejects``.  The merged table is written to a new
    version folder, and a marker with the next number names it only after the write
    completes, so readers see the old or the new table, never half of one; a rerun after a
    stop recomputes the same table.
    """
    rejected_updates(table, updates).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    merged = status_update_upsert(table, updates)
    version = uuid.uuid4().hex
    merged.write.mode("overwrite").parquet(f"{out_dir}/versions/{version}")
    markers = read_if_present(spark, f"{out_dir}/markers")
    turn = 1 + (markers.agg(F.max("turn")).first()[0] if markers else 0)
    spark.range(1, numPartitions=1).select(F.lit(turn).cast("bigint").alias("turn"), F.lit(version).alias("version")).write.mode("append").parquet(f"{out_dir}/markers")
    return current_table(spark, out_dir, table.schema)


def current_table(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """The table version named by the marker with the highest number."""
    version = spark.read.parquet(f"{out_dir}/markers").agg(F.max_by("version", "turn")).first()[0]
    return spark.read.schema(schema).parquet(f"{out_dir}/versions/{version}")


def api_payload_ingest(spark: SparkSession, responses: DataFrame, out_dir: str) -> DataFrame:
    """Append rows of newly landed API responses to a raw table; re-ingesting adds nothing.

    Responses already in the raw table (or already quarantined) are skipped with a left anti
    join on ``response_id``; rejected responses are appended to a quarantine table with the
    reason.  Returns the raw table.
    """
    raw_path, quarantine_path = f"{out_dir}/raw", f"{out_dir}/quarantine"
    seen = _existing_ids(spark, [raw_path, quarantine_path])
    fresh = responses if seen is None else responses.join(seen, "response_id", "left_anti")
    rows, rejects = read_api_responses(fresh)
    rows.write.mode("append").parquet(raw_path)
    rejects.write.mode("append").parquet(quarantine_path)
    return spark.read.schema(rows.schema).parquet(raw_path)


def _existing_ids(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    frames = []
    for p in paths:
        found = read_if_present(spark, p)
        if found is not None:
            frames.append(found.select("response_id"))
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def incremental_clean_append(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Clean the CSV files not processed yet and append them to the cleaned table.

    Processed file names are kept in a log table beside the output; files in it are skipped.
    The new batch is cleaned on its own (its own duplicates, medians and fences) and written
    to a folder of its own; only then are its file names logged.  Batches that the log does not
    name are never read, so a run that stops midway is redone in full by the next run and leaves
    no rows behind.  Returns the cleaned table.
    """
    table_path, log_path = f"{out_dir}/cleaned", f"{out_dir}/processed_files"
    log = read_if_present(spark, log_path)
    fresh = lines if log is None else lines.join(log.select("file_name").distinct(), "file_name", "left_anti")
    batch = uuid.uuid4().hex
    fresh.select("file_name").distinct().write.mode("overwrite").parquet(f"{out_dir}/work/{batch}/files")
    files = spark.read.parquet(f"{out_dir}/work/{batch}/files")
    rows = read_landing(fresh, f"{out_dir}/quarantine/{batch}")
    if not rows.isEmpty():
        cleaned = clean_and_enrich(rows, f"{out_dir}/work/{batch}").select(*ENRICHED_COLUMNS)
        cleaned.write.mode("overwrite").parquet(f"{table_path}/batch={batch}")
    files.withColumn("batch", F.lit(batch)).write.mode("append").parquet(log_path)
    schema = _schema(spark, ENRICHED_SCHEMA)
    table = read_if_present(spark, table_path, StructType([*schema.fields, StructField("batch", StringType())]))
    if table is None:
        return spark.createDataFrame([], schema)
    complete = spark.read.parquet(log_path).select("batch").distinct()
    return table.join(complete, "batch", "left_semi").select(*ENRICHED_COLUMNS)
