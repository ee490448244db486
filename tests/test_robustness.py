"""Long records, strict parsing, and jobs that stop half-way."""

import os
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from txnlens.operators import reports
from txnlens.operators.fill import fill_forward_backward
from txnlens.plans import jobs, queries
from txnlens.runtime import arrow_batches, checkpoint_root, read_if_present
from txnlens.schema import INPUT_COLUMNS
from txnlens.sources.json_bodies import read_api_responses, read_json_files
from txnlens.sources.landing_csv import read_landed_csv

DATA = os.environ["TEST_DATA_DIR"] + "/sf0.001"


def landing(spark, records, columns=INPUT_COLUMNS):
    lines = [",".join(columns), *records]
    return spark.createDataFrame([("f.csv", i, line) for i, line in enumerate(lines, 1)], "file_name string, line_no bigint, line string")


def record(**values):
    return ",".join(values.get(c, "") for c in INPUT_COLUMNS)


def test_very_long_csv_records(spark):
    long = "x, " * 300_000
    rows, rejects = read_landed_csv(landing(spark, [record(transaction_id="a", merchant_category=f'"{long}"'), record(transaction_id="b", merchant_category='"' + '""' * 300_000 + '"'), "," * 200_000, '"open']))
    got = {r["transaction_id"]: r["merchant_category"] for r in rows.collect()}
    assert got == {"a": long, "b": '"' * 300_000}
    assert sorted(r["reason"] for r in rejects.collect()) == ["field_count", "unterminated_quote"]


def test_amount_with_type_suffix_is_rejected(spark):
    rows, rejects = read_landed_csv(landing(spark, [record(amount_inr="12.5d"), record(amount_inr="12.5")]))
    assert [r["amount_inr"] for r in rows.collect()] == [12.5] and [r["reason"] for r in rejects.collect()] == ["bad_amount"]


def test_timestamp_with_trailing_newline_is_null(spark):
    from txnlens.functions.parsing import parse_timestamp_text

    df = spark.createDataFrame([("2024-01-01 10:00:00\n",), ("2024-01-01 10:00:00",)], "t string")
    assert [r[0] is None for r in df.select(parse_timestamp_text(F.col("t"))).collect()] == [True, False]


@pytest.mark.parametrize("body", ['[{"transaction_id": "a"}] junk', '{"transaction_id": "a"} junk', "[{'transaction_id': 'a'}]", '[{"transaction_id": "a"}] junk]', '[{"transaction_id": "a"}] [1]', '{"transaction_id": "a"} x}', '{"transaction_id": "a"}{"transaction_id": "b"}', '{"transaction_id": "a"}, "b": {}', "[1]] [[2]", "", '[{"transaction_id"', "7", "null"])
def test_invalid_json_is_rejected(spark, body):
    df = spark.createDataFrame([(1, 200, body)], "response_id bigint, http_status int, body string")
    rows, rejects = read_json_files(df)
    assert rows.count() == 0 and rejects.count() == 1


def test_text_elements_give_nulls(spark):
    body = '["{\\"transaction_id\\": \\"q\\"}", {"transaction_id": "a", "amount_inr": 12.50, "fraud_flag": true}, [1], null]\n'
    df = spark.createDataFrame([(1, 200, body)], "response_id bigint, http_status int, body string")
    for rows, rejects in (read_json_files(df), read_api_responses(df)):
        got = [tuple(r[c] for c in ("transaction_id", "amount_inr", "fraud_flag")) for r in rows.collect()]
        assert got == [(None, None, None), ("a", 12.5, True), (None, None, None), (None, None, None)] and rejects.count() == 0


def test_text_in_place_of_a_data_array_is_rejected(spark):
    df = spark.createDataFrame([(1, 200, '{"data": "[1,2]"}'), (2, 200, '{"data": [{"transaction_id": "a"}]}')], "response_id bigint, http_status int, body string")
    rows, rejects = read_api_responses(df)
    assert [r["transaction_id"] for r in rows.collect()] == ["a"] and [r["response_id"] for r in rejects.collect()] == [1]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_fill_is_right_with_and_without_exchange_reuse(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(200_000).select("id", F.when(F.xxhash64("id") % 500 == 0, F.col("id")).alias("x"))
        got = fill_forward_backward(df, ["x"], ["id"], ranges=16).orderBy("id").toPandas()["x"]
        assert np.array_equal(got, df.orderBy("id").toPandas()["x"].ffill().bfill())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_preview_shuffles_nothing(spark):
    plan = queries.preview_rows(spark, DATA)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_failed_gate_writes_no_data(spark, tmp_path):
    raw = spark.read.parquet(f"{DATA}/payments.parquet")
    loaded = jobs.quality_gated_load(spark, raw.limit(3).union(raw.limit(3)).withColumn("amount_inr", F.lit(None).cast("double")), str(tmp_path))
    assert loaded.count() == 0 and os.listdir(tmp_path) == ["checks"]


def test_append_ignores_a_batch_that_was_not_logged(spark, tmp_path):
    lines = spark.read.parquet(f"{DATA}/csv_landing.parquet")
    full = jobs.incremental_clean_append(spark, lines, str(tmp_path)).count()
    assert full > 0
    leftover = spark.read.parquet(f"{tmp_path}/cleaned").drop("batch")
    leftover.write.parquet(f"{tmp_path}/cleaned/batch=stopped")
    assert jobs.incremental_clean_append(spark, lines, str(tmp_path)).count() == full


def test_only_a_missing_table_counts_as_absent(spark, tmp_path):
    assert read_if_present(spark, f"{tmp_path}/none") is None
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception) as error:
        read_if_present(spark, f"{tmp_path}/bad").count()
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"


def test_quantiles_of_an_empty_amount_column(spark, tmp_path):
    spark.read.parquet(f"{DATA}/ledger.parquet").withColumn("amount_inr", F.lit(None).cast("decimal(10,2)")).write.parquet(f"{tmp_path}/ledger.parquet")
    assert [r["amount"] for r in queries.amount_quantiles_approx(spark, str(tmp_path)).collect()] == [None] * 7


def test_fraud_summary_of_an_empty_table(spark, tmp_path):
    empty = spark.read.parquet(f"{DATA}/ledger.parquet").limit(0)
    expected = {"total_transactions": 0.0, "fraud_transactions": 0.0, "fraud_rate_percent": None}
    assert {r["metric"]: r["value"] for r in jobs.report_suite(empty, str(tmp_path)).reports()["fraud_summary"].collect()} == expected
    long = reports.report_suite_long(empty).where("report = 'fraud_summary'")
    assert {r["measure"]: r["value"] for r in long.collect()} == expected


def test_full_run_records_each_stage_and_a_failing_one(spark, tmp_path, monkeypatch):
    lines = spark.read.parquet(f"{DATA}/csv_landing.parquet")
    run = jobs.etl_full_run(spark, lines, str(tmp_path / "whole"))
    assert [(r["step"], r["status"]) for r in run.audit.collect()] == [(s, "SUCCESS") for s in ("extraction", "transformation", "loading", "analysis")]
    total = run.manifest.where("report = 'fraud_summary'").count()
    assert run.table.count() == run.audit.where("step = 'loading'").first()["record_count"] and total == 2

    def full_disk(*_):
        raise OSError("no space left")

    monkeypatch.setattr(jobs, "write_csv", full_disk)
    with pytest.raises(OSError, match="no space"):
        jobs.etl_full_run(spark, lines, str(tmp_path / "failed"))
    steps = {r["step"]: r["status"] for r in spark.read.parquet(str(tmp_path / "failed/audit")).collect()}
    assert steps == {"extraction": "SUCCESS", "transformation": "SUCCESS", "loading": "FAILED"}


def test_failed_database_load_is_recorded_and_the_run_goes_on(spark, tmp_path, monkeypatch):
    def no_database(*_):
        raise ConnectionError("refused")

    monkeypatch.setattr(jobs, "write_table", no_database)
    lines = spark.read.parquet(f"{DATA}/csv_landing.parquet")
    run = jobs.etl_full_run(spark, lines, str(tmp_path), jdbc_url="jdbc:none", run_analysis=False)
    steps = {r["step"]: r["status"] for r in run.audit.collect()}
    assert run.table.count() > 0 and steps["database_load"] == "FAILED" and steps["loading"] == "SUCCESS"


def test_a_cluster_must_name_its_shared_folder():
    settings = {"spark.master": "spark://example:7077"}
    session = SimpleNamespace(conf=SimpleNamespace(get=settings.get))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)


def test_batch_size_is_restored_after_an_error(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    with pytest.raises(KeyError), arrow_batches(spark, "8m"):
        assert spark.conf.get(key) == "8m"
        raise KeyError
    assert spark.conf.get(key) == before


def test_cleaning_logs_removed_copies_and_nulls(spark, caplog):
    raw = spark.read.parquet(f"{DATA}/payments.parquet")
    with caplog.at_level("INFO"):
        kept = queries.dedup_exact(spark, DATA).count()
        queries.clean_table(spark, DATA)
    assert f"dedup_exact removed {raw.count() - kept} exact copies" in caplog.messages
    missing = raw.distinct().where("transaction_id is null").count()
    assert any(m.startswith(f"nulls in transaction_id: {missing} ") for m in caplog.messages)


def test_empty_extract_leaves_only_the_audit(spark, tmp_path):
    header_only = spark.read.parquet(f"{DATA}/csv_landing.parquet").where("line_no = 1")
    run = jobs.etl_full_run(spark, header_only, str(tmp_path))
    assert run.table is None and os.listdir(tmp_path) == ["audit"]
    assert [(r["step"], r["status"]) for r in run.audit.collect()] == [("extraction", "FAILED")]


def test_infinite_and_huge_amounts_end_up_outside_the_fences(spark, tmp_path):
    amounts = ["Infinity", "-Infinity", "1e999", "1.7e308", "-1.7e308", "1e-300", *map(str, range(1, 40))]
    lines = landing(spark, [record(transaction_id=f"T{i}", timestamp="2024-01-01", amount_inr=a) for i, a in enumerate(amounts)])
    kept = jobs.csv_clean_enrich_export(spark, lines, str(tmp_path))
    assert sorted(r["amount_inr"] for r in kept.collect()) == [1e-300, *map(float, range(1, 40))]


def test_jobs_over_landed_files_return_what_they_write(spark, tmp_path):
    lines = spark.read.parquet(f"{DATA}/csv_landing.parquet")
    exported = jobs.csv_clean_enrich_export(spark, lines, str(tmp_path / "export"))
    manifest = jobs.csv_analyze_export_reports(spark, lines, str(tmp_path / "analyze")).collect()
    assert {(r["report"], r["format"]) for r in manifest} == {(n, f) for n in reports.REPORT_NAMES for f in ("csv", "json")}
    total = {r["measure"]: r["value"] for r in reports.report_suite_long(exported).where("report = 'fraud_summary'").collect()}
    assert total["total_transactions"] == exported.count()
    twice = jobs.transform_then_analyze(spark, lines, str(tmp_path / "again"))
    separate = reports.report_suite_long(spark.read.parquet(str(tmp_path / "again/analyze/enriched")))
    assert_same_rows(twice, separate.columns, separate.collect())
    again = twice.where("measure = 'total_transactions' AND report = 'fraud_summary'").first()
    assert 0 < again["value"] <= exported.count()
