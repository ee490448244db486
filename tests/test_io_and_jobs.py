"""Sources, sinks, streams and jobs: round trips, brute-force twins and invariants."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_rows
from txnlens.operators import reports
from txnlens.plans import jobs, queries
from txnlens.plans.reference_sql import FORWARD_BACKWARD_FILLED
from txnlens.schema import INPUT_COLUMNS
from txnlens.sources.json_bodies import read_api_responses, read_json_files
from txnlens.sources.landing_csv import bulk_load_landed_csv, read_landed_csv
from txnlens.streaming.ingest import ingest_landed_payments
from txnlens.streaming.monitor import accepted_events, hourly_counts, monitor_landed_payments

# The records below are made up for the tests.
_HEADER = "transaction_id,merchant_category,amount_inr,fraud_flag"
_LINES = [
    ("f1.csv", 1, _HEADER),
    ("f1.csv", 2, 'T1,"Food, Drinks",12.5,True'),
    ("f1.csv", 3, 'T2,"Store ""Express""",NA,false'),
    ("f1.csv", 4, 'T3,"two\nlines",  7 ,FALSE'),
    ("f1.csv", 5, "T4,  Groceries  ,NaN,"),
    ("f1.csv", 6, 'T5,"open,3,True'),
    ("f1.csv", 7, "T6,Fuel,3"),
    ("f1.csv", 8, "T7,Fuel,abc,True"),
    ("f1.csv", 9, "T8,Fuel,1,maybe"),
    ("f1.csv", 10, "T4,  Groceries  ,NaN,"),
    ("f2.csv", 1, "fraud_flag,transaction_id,amount_inr,merchant_category"),
    ("f2.csv", 2, "True,T9,5,None"),
]
_COLUMNS = ("transaction_id", "merchant_category", "amount_inr", "fraud_flag")


def test_landed_csv_records_by_header(spark):
    lines = spark.createDataFrame(_LINES, "file_name string, line_no long, line string")
    rows, rejects = read_landed_csv(lines, _COLUMNS)
    got = sorted((tuple(r) for r in rows.collect()), key=lambda r: r[0])
    assert got == [
        ("T1", "Food, Drinks", 12.5, True),
        ("T2", 'Store "Express"', None, False),
        ("T3", "two\nlines", 7.0, False),
        ("T4", "  Groceries  ", None, None),
        ("T4", "  Groceries  ", None, None),
        ("T9", None, 5.0, True),
    ]
    reasons = {r["line_no"]: r["reason"] for r in rejects.collect()}
    assert reasons == {6: "unterminated_quote", 7: "field_count", 8: "bad_amount", 9: "bad_flag"}


def _record(**over):
    base = dict(zip(INPUT_COLUMNS, ["T1", "2024-01-01 10:00:00", "P2P", "Fuel", "10.50", "SUCCESS", "18-24", "25-34",
                                    "S", "B1", "B2", "iOS", "4G", "true"]))
    base.update(over)
    return ",".join(base[c] for c in INPUT_COLUMNS)


def test_typed_bulk_load_by_position(spark):
    records = [
        _record(),
        _record(transaction_id="T2", merchant_category="NA", fraud_flag="Y"),
        _record(transaction_id="T3", amount_inr="1.234"),
        _record(transaction_id="T4", timestamp="2024-01-01T10:00:00"),
        _record(transaction_id="T5", fraud_flag="maybe"),
        _record(transaction_id="T6", sender_age_group="x" * 21),
        _record(transaction_id=""),
        _record(transaction_id="T8", amount_inr="100000000.00"),
        _record(transaction_id="T9", network_type='""'),
    ]
    lines = [("f.csv", 1, ",".join(INPUT_COLUMNS))] + [("f.csv", i + 2, r) for i, r in enumerate(records)]
    rows, rejects = bulk_load_landed_csv(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    got = {r["transaction_id"]: r for r in rows.collect()}
    assert sorted(got) == ["T1", "T2", "T9"]
    assert got["T2"]["merchant_category"] == "NA" and got["T2"]["fraud_flag"] is True
    assert str(got["T1"]["amount_inr"]) == "10.50" and got["T1"]["hour_of_day"] is None
    assert got["T9"]["network_type"] == ""
    reasons = {r["line_no"]: r["reason"] for r in rejects.collect()}
    assert reasons == {4: "bad_amount", 5: "bad_timestamp", 6: "bad_flag", 7: "too_long_sender_age_group",
                       8: "null_transaction_id", 9: "bad_amount"}


# Made-up response bodies for the tests.
_BODIES = [
    (1, 200, '[{"transaction_id": "A", "amount_inr": "12.5", "fraud_flag": true}, 7, null]'),
    (2, 200, '{"data": [{"transaction_id": "B", "amount_inr": 3}], "page": 1, "has_more": false}'),
    (3, 200, '{"transaction_id": "C", "extra": 1}'),
    (4, 200, "[]"),
    (5, 429, '{"error": "rate limited", "status": 429}'),
    (6, 200, "7"),
    (7, 200, "null"),
    (8, 200, '[{"transaction_id": "D"'),
    (9, 200, '{"data": "nope"}'),
]


def test_api_payloads_unwrap_envelopes_and_reject_errors(spark):
    df = spark.createDataFrame(_BODIES, "response_id long, http_status int, body string")
    rows, rejects = read_api_responses(df)
    got = sorted(((r["response_id"], r["transaction_id"], r["amount_inr"], r["fraud_flag"]) for r in rows.collect()), key=repr)
    expected = [(1, None, None, None), (1, None, None, None), (1, "A", 12.5, True), (2, "B", 3.0, None), (3, "C", None, None)]
    assert got == sorted(expected, key=repr)
    assert {r["response_id"] for r in rejects.collect()} == {5, 6, 7, 8, 9}


def test_json_files_are_not_unwrapped(spark):
    df = spark.createDataFrame(_BODIES, "response_id long, http_status int, body string")
    rows, failed = read_json_files(df)
    by_id = [(r["response_id"], r["transaction_id"]) for r in rows.collect()]
    assert (2, None) in by_id and (5, None) in by_id and (9, None) in by_id
    assert {r["response_id"] for r in failed.collect()} == {6, 7, 8}


def test_csv_and_json_round_trip_is_lossless(spark, scratch_dir):
    # Made-up rows with awkward text.
    rows = [
        ('a "quoted", value', " padded ", "tab\there", "line\nbreak", dt.datetime(2024, 1, 1, 1, 2, 3, 456789), Decimal("1.25")),
        ("", "NA", None, "null", None, None),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, t timestamp_ntz, x decimal(10,2)")
    back = jobs.export_csv_json(spark, df, scratch_dir)
    for fmt in ("csv", "json"):
        got = sorted((tuple(r)[:-1] for r in back.where(F.col("format") == fmt).collect()), key=repr)
        assert got == sorted((tuple(r) for r in df.collect()), key=repr), fmt


def test_report_suite_equals_separate_reports(spark, test_data_dir):
    ledger = spark.read.parquet(f"{test_data_dir}/sf0.01/ledger.parquet")
    long = {(r["report"], r["group_key"], r["measure"]): r["value"] for r in reports.report_suite_long(ledger).collect()}
    expected = {}
    for name, df in reports.all_reports(ledger).items():
        if name == "fraud_summary":
            for r in df.collect():
                expected[(name, None, r["metric"])] = r["value"]
        elif name == "amount_distribution":
            for r in df.collect():
                expected[(name, None, r["statistic"])] = r["statistics"]
        else:
            spec = reports.REPORTS_BY_NAME[name]
            for r in df.collect():
                key = "|".join(str(r[k]).lower() if isinstance(r[k], bool) else str(r[k]) for k in spec.keys)
                for m, _ in spec.measures:
                    expected[(name, key, m)] = None if r[m] is None else float(r[m])
    assert long.keys() == expected.keys()
    for k, v in expected.items():
        assert (v is None and long[k] is None) or abs(long[k] - v) < 1e-9, k


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forward_backward_fill_untied_rows_match_sql(spark, test_data_dir, folder):
    """Rows tied on the whole order may be taken in either order; untied rows must match."""
    data_dir = f"{test_data_dir}/{folder}"
    result = queries.fill_forward_backward(spark, data_dir)
    tie_key = ["landed_at", "transaction_id", "timestamp"]
    counts = result.groupBy(*tie_key).count()
    untied = result.join(counts.where("count = 1").drop("count"), tie_key, "left_semi").select(*result.columns)
    cols, rows = duckdb_rows(
        data_dir,
        f"WITH r AS ({FORWARD_BACKWARD_FILLED}), k AS (SELECT landed_at, transaction_id, timestamp FROM payments "
        "GROUP BY ALL HAVING count(*) = 1) SELECT r.* FROM r SEMI JOIN k USING (landed_at, transaction_id, timestamp)",
    )
    assert_same_rows(untied, cols, rows)
    assert result.where(F.col("updated_at").isNull()).count() == 0


def _write_landed_files(spark, data_dir, target):
    payments = spark.read.parquet(f"{data_dir}/payments.parquet")
    cut = payments.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    first = payments.where(F.col("landed_at") < cut)
    second = payments.where(F.col("landed_at") >= cut)
    first.coalesce(1).write.parquet(f"{target}/part_a")
    second.coalesce(1).write.parquet(f"{target}/part_b")
    return payments.schema


def _expected_ingest(data_dir):
    rows = duckdb.sql(
        f"SELECT * FROM '{data_dir}/payments.parquet' WHERE transaction_id IS NOT NULL ORDER BY transaction_id, landed_at"
    ).fetchall()
    kept, last = [], {}
    for r in rows:
        tid, landed = r[0], r[16]
        if last.get(tid) is None or landed - last[tid] > dt.timedelta(hours=24):
            kept.append(r)
            last[tid] = landed
    return kept


def test_stream_ingest_survives_restart(spark, test_data_dir, scratch_dir):
    data_dir = f"{test_data_dir}/sf0.001"
    landing = os.path.join(scratch_dir, "landing")
    schema = _write_landed_files(spark, data_dir, landing)
    out = os.path.join(scratch_dir, "ingest")
    ingest_landed_payments(spark, f"{landing}/part_a/*.parquet", schema, out, max_files_per_trigger=1)
    # restart: the second landed file arrives and the same job resumes from its checkpoint
    result = ingest_landed_payments(spark, f"{landing}/part_*/*.parquet", schema, out, max_files_per_trigger=1)
    expected = _expected_ingest(data_dir)
    assert sorted(tuple(r)[:1] + tuple(r)[16:] for r in result.collect()) == sorted(r[:1] + r[16:] for r in expected)
    assert result.count() == len(expected)


def test_fraud_monitor_equals_batch_windows(spark, test_data_dir, scratch_dir):
    data_dir = f"{test_data_dir}/sf0.001"
    payments = spark.read.parquet(f"{data_dir}/payments.parquet")
    streamed = monitor_landed_payments(spark, f"{data_dir}/payments*.parquet", payments.schema, scratch_dir)
    batch = hourly_counts(accepted_events(payments))
    assert sorted(map(tuple, streamed.collect()), key=lambda r: r[0]) == sorted(map(tuple, batch.collect()), key=lambda r: r[0])


def test_a_time_far_ahead_closes_no_window_of_later_files(spark, tmp_path):
    schema = "timestamp string, fraud_flag string, landed_at timestamp_ntz"

    def land(name, *rows):
        rows = [(t, f, dt.datetime.fromisoformat(landed)) for t, f, landed in rows]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in" / name))

    def run():
        found = monitor_landed_payments(spark, f"{tmp_path}/in/*", spark.createDataFrame([], schema).schema, str(tmp_path / "out"))
        return {(r["window_start"].isoformat(), r["transaction_count"], r["fraud_count"]) for r in found.collect()}

    land("a", ("2024-01-05 10:10:00", "False", "2024-01-05 10:11:00"), ("2094-01-05 10:10:00", "True", "2024-01-05 10:12:00"))
    first = {("2024-01-05T10:00:00", 1, 0), ("2094-01-05T10:00:00", 1, 1)}
    assert run() == first
    land("b", ("2024-01-05 10:20:00", "True", "2024-01-06 09:00:00"), ("2024-01-09 08:00:00", "False", "2024-01-09 08:00:01"))
    land("c", ("2024-01-09 08:30:00", "False", "2024-01-09 08:29:59"))
    assert run() == {("2024-01-05T10:00:00", 2, 1), ("2094-01-05T10:00:00", 1, 1), ("2024-01-09T08:00:00", 2, 0)}


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv"])
def test_csv_format_convert_round_trips(spark, scratch_dir, fmt):
    header = ",".join(INPUT_COLUMNS)
    lines = spark.createDataFrame(
        [("f.csv", 1, header), ("f.csv", 2, _record()), ("f.csv", 3, _record(merchant_category='" a, ""b"" "'))],
        "file_name string, line_no long, line string",
    )
    back = jobs.csv_format_convert(spark, lines, scratch_dir, fmt)
    rows, _ = read_landed_csv(lines)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
