"""Named queries over a folder of transaction tables.

Each function takes a session and a folder holding the Parquet tables ``payments`` (raw
landed transactions), ``ledger`` (the stored, typed table), ``csv_landing`` (landed CSV
records), ``api_responses`` (landed response bodies) and ``status_updates`` (delivered
status changes), runs one job over the whole tables, and returns its result as a DataFrame.
Jobs that write files do so in a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txnlens.operators import anonymise, cleaning, features, fraud_model, history, quality, reports, risk_patterns, rolling_quantiles, segment_monitor, views
from txnlens.operators.merge import status_update_upsert as merge_status_updates
from txnlens.operators.quantiles import approx_quantile_column
from txnlens.plans import jobs, landed, report_refresh
from txnlens.plans.suite_sql import report_suite_statement
from txnlens.runtime import new_run_dir, stage
from txnlens.sinks import shared_catalog
from txnlens.sinks.versions import VersionedTable
from txnlens.sources.files import read_table
from txnlens.sources.json_bodies import read_json_files
from txnlens.sources.landing_csv import bulk_load_landed_csv, read_landed_csv


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger")


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_landing")


# ------------------------------------------------------------------ cleaning of raw payments


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payments without exact copies (every column equal); the number removed is logged."""
    before, after = Observation(), Observation()
    kept = stage(cleaning.dedup_exact(_payments(spark, data_dir), (before, after)), new_run_dir(spark, "dedup_exact"))
    cleaning.log.info("dedup_exact removed %s exact copies", before.get["rows"] - after.get["rows"])
    return kept


def fill_text_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payments with missing text attributes set to 'Unknown'."""
    return cleaning.fill_text_unknown(_payments(spark, data_dir))


def fill_numeric_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payments with missing retry counts set to the exact median retry count."""
    return cleaning.fill_numeric_median(_payments(spark, data_dir), ["retry_count"])


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payments with missing update and landing times filled along the landing order."""
    df = _payments(spark, data_dir)
    return cleaning.fill_forward_backward(df, ["updated_at", "landed_at"], list(cleaning.RAW_FILL_ORDER))


def _log_nulls(profile: DataFrame) -> None:
    for row in profile.collect():
        cleaning.log.info("nulls in %s: %s (%.3f%%)", row["column_name"], row["null_count"], row["null_percentage"])


def handle_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payments after the missing-value rules; the null profile is logged first."""
    df = _payments(spark, data_dir)
    _log_nulls(cleaning.profile_nulls(df))
    return cleaning.handle_missing(df, stage_dir=new_run_dir(spark, "handle_missing"))


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payments with the timestamp text parsed; unparseable text becomes null."""
    return cleaning.coerce_timestamps(_payments(spark, data_dir), ["timestamp"])


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payments with every text value trimmed and upper-cased."""
    return cleaning.normalize_text(_payments(spark, data_dir))


def coerce_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payments with the fraud flag parsed to a never-null boolean."""
    return cleaning.coerce_booleans(_payments(spark, data_dir), ["fraud_flag"])


def filter_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payments whose amount lies inside the exact interquartile fences."""
    return cleaning.filter_outliers_iqr(_payments(spark, data_dir), ["amount_inr"])


def filter_outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payments within three sample standard deviations of the mean amount."""
    return cleaning.filter_outliers_zscore(_payments(spark, data_dir), ["amount_inr"])


def outlier_fences_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Raw payments inside interquartile fences built from approximate quartiles (one pass)."""
    df = _payments(spark, data_dir)
    amount = F.col("amount_inr").cast("double")
    q = df.agg(approx_quantile_column(amount, [0.25, 0.75], accuracy).alias("q"))
    fences = q.select(
        (F.col("q")[0] - 1.5 * (F.col("q")[1] - F.col("q")[0])).alias("_lo"),
        (F.col("q")[1] + 1.5 * (F.col("q")[1] - F.col("q")[0])).alias("_hi"),
    )
    kept = df.crossJoin(F.broadcast(fences)).where(
        ~F.isnan(amount) & amount.between(F.col("_lo"), F.col("_hi"))
    )
    return kept.select(*df.columns)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payments through the whole cleaning chain; removed copies and nulls before filling are logged."""
    run = cleaning.clean_table(_payments(spark, data_dir))
    cleaning.log.info("clean_table removed %s exact copies", run.duplicates_removed)
    _log_nulls(run.nulls_before_fill)
    return run.table


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share per raw payment column that has nulls."""
    return cleaning.profile_nulls(_payments(spark, data_dir))


def validate_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the raw payments have at least one row and one column."""
    return quality.validate_extract(_payments(spark, data_dir))


def validate_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payments against their cleaned and enriched form."""
    raw = _payments(spark, data_dir)
    transformed = features.derive_features(cleaning.clean_table(raw).table)
    return quality.validate_transform(raw, transformed)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share, size and duplicate share checks of the raw payments."""
    return quality.quality_gate(_payments(spark, data_dir))


def quality_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned payments, loaded only when the raw data passes every quality check."""
    return jobs.quality_gated_load(spark, _payments(spark, data_dir), new_run_dir(spark, "quality_gated_load"))


# ------------------------------------------------------------------ the stored table


def drop_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose id is not repeated (null ids stay)."""
    return cleaning.drop_repeated_ids(_ledger(spark, data_dir))


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows that have an id and a time."""
    return cleaning.drop_null_keys(_ledger(spark, data_dir))


def fill_amount_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with missing amounts set to zero."""
    return cleaning.fill_amount_zero(_ledger(spark, data_dir), ["amount_inr"])


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with calendar, band, log-amount, age-pair and same-bank columns."""
    return features.derive_features(_ledger(spark, data_dir))


# Probabilities reported by the approximate amount quantiles.
QUANTILE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def amount_quantiles_approx(
    spark: SparkSession, data_dir: str, probabilities=QUANTILE_PROBABILITIES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate stored-amount percentiles in one pass (rank error about 1/accuracy)."""
    df = _ledger(spark, data_dir)
    q = df.agg(approx_quantile_column(F.col("amount_inr").cast("double"), list(probabilities), accuracy).alias("q"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return q.select("q", F.posexplode(probs).alias("i", "probability")).select("probability", F.get("q", "i").cast("double").alias("amount"))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A handful of stored rows."""
    return _ledger(spark, data_dir).limit(n)


def profile_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_completeness(_ledger(spark, data_dir))


def profile_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_repeated_ids(_ledger(spark, data_dir))


def profile_amount_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_amount_range(_ledger(spark, data_dir))


def profile_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.profile_time_range(_ledger(spark, data_dir))


def find_sigma_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.find_sigma_outliers(_ledger(spark, data_dir))


def validate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_load(_ledger(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_constraints(_ledger(spark, data_dir))


def cleaned_table_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched stored table written partitioned by year and month, read back."""
    return jobs.cleaned_table_partitioned_write(spark, _ledger(spark, data_dir), new_run_dir(spark, "partitioned_write"))


def export_csv_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table written losslessly as CSV and JSON, both read back."""
    return jobs.export_csv_json(spark, _ledger(spark, data_dir), new_run_dir(spark, "export_csv_json"))


def report_export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report over the stored table exported as csv, json and parquet; the manifest."""
    return jobs.report_export_manifest(spark, _ledger(spark, data_dir), new_run_dir(spark, "report_export"))


def sql_profile_and_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.sql_profile_and_cleanup(spark, _ledger(spark, data_dir), new_run_dir(spark, "profile_and_cleanup"))


def dashboard_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.dashboard_views_publish(spark, _ledger(spark, data_dir))


def status_update_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table with delivered status changes merged in (written as a new version)."""
    ledger, updates = _ledger(spark, data_dir), read_table(spark, data_dir, "status_updates")
    return jobs.status_update_upsert_job(spark, ledger, updates, new_run_dir(spark, "status_update_upsert"))


def transaction_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which status each stored transaction had from when to when."""
    return history.status_history(_ledger(spark, data_dir), read_table(spark, data_dir, "status_updates"))


def shared_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard views over the stored table, saved for all sessions, as another session reads them."""
    out = new_run_dir(spark, "shared_dashboards")
    shared_catalog.refresh_shared_dashboards(_ledger(spark, data_dir), out)
    return shared_catalog.read_shared_dashboards(spark, out)


def stored_table_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a status merge, a clean-up and a return to the first version each changed in the stored table."""
    ledger, updates = _ledger(spark, data_dir), read_table(spark, data_dir, "status_updates")
    versions = VersionedTable(spark, new_run_dir(spark, "rollback"), ledger.schema)
    first = versions.write(ledger)
    versions.write(merge_status_updates(versions.read(), updates))
    table = cleaning.fill_amount_zero(cleaning.drop_repeated_ids(versions.read()), ["amount_inr"])
    versions.write(cleaning.drop_null_keys(table))
    last = versions.restore(first)
    changes = versions.changes(first + 1)
    for version in range(first + 2, last + 1):
        changes = changes.unionByName(versions.changes(version))
    return changes


def amount_quantiles_rolling(spark: SparkSession, data_dir: str, days: int = 30, probabilities=(0.05, 0.25, 0.5, 0.75, 0.95)) -> DataFrame:
    """Approximate amount percentiles of the last ``days`` days, for every day, from stored daily summaries."""
    summaries = stage(rolling_quantiles.daily_summaries(_ledger(spark, data_dir)), new_run_dir(spark, "daily_amounts"))
    return rolling_quantiles.rolling_quantiles(summaries, days, probabilities)


def segment_anomaly_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily payments and frauds of every segment against the four weeks before."""
    return segment_monitor.segment_anomalies(_ledger(spark, data_dir))


def anonymised_release(spark: SparkSession, data_dir: str, least: int = 10) -> DataFrame:
    """The cleaned-up stored transactions without rare combinations of attributes, written for release."""
    out = new_run_dir(spark, "release")
    table = jobs.sql_profile_and_cleanup(spark, _ledger(spark, data_dir), f"{out}/cleaned")
    return stage(anonymise.anonymised_release(table, least), f"{out}/release")


def fraud_risk_patterns(spark: SparkSession, data_dir: str, min_share: float = 0.001, min_lift: float = 2.0) -> DataFrame:
    """Combinations of up to three attributes in which fraud is markedly more frequent than overall."""
    return risk_patterns.fraud_risk_patterns(_ledger(spark, data_dir), min_share, min_lift)


def fraud_score_model(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2024, 10, 1)) -> DataFrame:
    """The chance of fraud of each payment from ``cutoff`` on, learnt from the payments before."""
    return fraud_model.fraud_scores(_ledger(spark, data_dir), cutoff, new_run_dir(spark, "fraud_model"))


# ------------------------------------------------------------------ landed files and bodies


def csv_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the landed CSV files, matched to columns by header name."""
    rows, rejects = read_landed_csv(_landing(spark, data_dir))
    rejects.write.mode("overwrite").parquet(new_run_dir(spark, "csv_files_read") + "/quarantine")
    return rows


def typed_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV records loaded by position into the typed stored schema."""
    rows, rejects = bulk_load_landed_csv(_landing(spark, data_dir))
    rejects.write.mode("overwrite").parquet(new_run_dir(spark, "typed_bulk_load") + "/quarantine")
    return rows


def json_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of landed JSON files (one per stored body); failed files are listed aside."""
    rows, failed = read_json_files(read_table(spark, data_dir, "api_responses"))
    failed.write.mode("overwrite").parquet(new_run_dir(spark, "json_file_ingest") + "/failed")
    return rows


def api_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of landed API responses appended to a raw table, envelopes unwrapped."""
    return jobs.api_payload_ingest(spark, read_table(spark, data_dir, "api_responses"), new_run_dir(spark, "api_ingest"))


def csv_format_convert(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return jobs.csv_format_convert(spark, _landing(spark, data_dir), new_run_dir(spark, "csv_convert"), fmt)


def csv_clean_enrich_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.csv_clean_enrich_export(spark, _landing(spark, data_dir), new_run_dir(spark, "csv_transform"))


def csv_analyze_export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.csv_analyze_export_reports(spark, _landing(spark, data_dir), new_run_dir(spark, "csv_analyze"))


def transform_then_analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.transform_then_analyze(spark, _landing(spark, data_dir), new_run_dir(spark, "transform_analyze"))


def etl_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job over the landed CSV files; returns the loaded table."""
    run = jobs.etl_full_run(spark, _landing(spark, data_dir), new_run_dir(spark, "etl"))
    if run.table is None:
        return spark.createDataFrame([], jobs.ENRICHED_SCHEMA)
    return run.table


def etl_stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit rows of one full run."""
    return jobs.etl_full_run(spark, _landing(spark, data_dir), new_run_dir(spark, "etl")).audit


def multi_source_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions from CSV files and API responses in one clean table with one row for each id."""
    responses = read_table(spark, data_dir, "api_responses")
    return landed.multi_source_consolidate(spark, _landing(spark, data_dir), responses, new_run_dir(spark, "consolidate")).table


def landed_record_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each landed CSV record reaches the cleaned table and, if not, why."""
    return landed.landed_record_trace(_landing(spark, data_dir), new_run_dir(spark, "record_trace"))


def report_suite_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report over the landed CSV files, brought up to date as they land in two batches."""
    out, landing = new_run_dir(spark, "report_refresh"), _landing(spark, data_dir)
    report_refresh.refresh_reports(landing.where(F.crc32("file_name") % 2 == 0), out)
    report_refresh.refresh_reports(landing, out)
    return report_refresh.current_reports(spark, out)


def incremental_clean_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned table after appending the landed files not processed before (a second run adds nothing)."""
    out = new_run_dir(spark, "incremental")
    landing = _landing(spark, data_dir)
    jobs.incremental_clean_append(spark, landing, out)
    return jobs.incremental_clean_append(spark, landing, out)


# ------------------------------------------------------------------ reports and views


def _report(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return reports.report(_ledger(spark, data_dir), name)

    run.__name__ = f"report_{name}"
    run.__doc__ = f"The {name.replace('_', ' ')} report over the stored table."
    return run


def _view(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return views.VIEWS[name](_ledger(spark, data_dir))

    run.__name__ = f"view_{name}"
    run.__doc__ = f"The {name.replace('_', ' ')} view over the stored table."
    return run


report_peak_hours = _report("peak_hours")
report_day_of_week_trends = _report("day_of_week_trends")
report_weekday_vs_weekend = _report("weekday_vs_weekend")
report_monthly_trends = _report("monthly_trends")
report_transaction_type_analysis = _report("transaction_type_analysis")
report_merchant_category_analysis = _report("merchant_category_analysis")
report_transaction_status_analysis = _report("transaction_status_analysis")
report_amount_distribution = _report("amount_distribution")
report_state_wise_analysis = _report("state_wise_analysis")
report_fraud_summary = _report("fraud_summary")
report_fraud_by_age_group = _report("fraud_by_age_group")
report_high_risk_merchants = _report("high_risk_merchants")
report_bank_pair_analysis = _report("bank_pair_analysis")
report_same_bank_vs_different = _report("same_bank_vs_different")
report_age_group_interactions = _report("age_group_interactions")
report_device_type_analysis = _report("device_type_analysis")
report_network_type_analysis = _report("network_type_analysis")
report_device_network_analysis = _report("device_network_analysis")


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report over the stored table in one long table, from one fused scan."""
    return reports.report_suite_long(_ledger(spark, data_dir))


def report_suite_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report suite computed by its one SQL statement."""
    name = f"ledger_{uuid.uuid4().hex}"
    _ledger(spark, data_dir).createOrReplaceTempView(name)
    return spark.sql(report_suite_statement(name))


view_peak_hours = _view("peak_hours")
view_day_of_week_trends = _view("day_of_week_trends")
view_sender_vs_receiver = _view("sender_vs_receiver")
view_fraud_transaction_type = _view("fraud_transaction_type")
view_fraud_merchant_category = _view("fraud_merchant_category")
view_fraud_device_type = _view("fraud_device_type")
view_age_group = _view("age_group")
view_bank_preferences = _view("bank_preferences")
view_sender_state_transactions = _view("sender_state_transactions")
view_network_type_analysis = _view("network_type_analysis")
view_hour_of_day_trends = _view("hour_of_day_trends")
view_sender_state_bank_amount = _view("sender_state_bank_amount")
view_device_network_usage = _view("device_network_usage")
view_merchant_transaction_amount = _view("merchant_transaction_amount")
view_weekday_vs_weekend = _view("weekday_vs_weekend")
view_sender_age_group = _view("sender_age_group")
view_high_risk_merchant_categories = _view("high_risk_merchant_categories")
view_device_network_usage_unranked = _view("device_network_usage_unranked")


# ------------------------------------------------------------------ streams


def landed_payments_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed payments ingested as a stream, re-sent rows within 24 hours dropped."""
    from txnlens.streaming.ingest import ingest_landed_payments

    source = f"{data_dir.rstrip('/')}/payments*.parquet"
    schema = _payments(spark, data_dir).schema
    return ingest_landed_payments(spark, source, schema, new_run_dir(spark, "payment_ingest"))


def stream_hourly_fraud_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hour transaction and fraud counts by event time, from a stream of landed payments."""
    from txnlens.streaming.monitor import monitor_landed_payments

    source = f"{data_dir.rstrip('/')}/payments*.parquet"
    schema = _payments(spark, data_dir).schema
    return monitor_landed_payments(spark, source, schema, new_run_dir(spark, "fraud_monitor"))


def status_update_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after merging the stream of delivered status changes."""
    from txnlens.streaming.status_merge import merge_status_stream

    source = f"{data_dir.rstrip('/')}/status_updates*.parquet"
    schema = read_table(spark, data_dir, "status_updates").schema
    return merge_status_stream(spark, _ledger(spark, data_dir), source, schema, new_run_dir(spark, "status_merge"))
