"""Versioned tables, rolling percentiles, segment monitoring and anonymised releases."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from txnlens.operators.anonymise import IDENTIFYING, anonymised_release
from txnlens.operators.features import calendar_columns
from txnlens.operators.rolling_quantiles import daily_summaries, rolling_quantiles
from txnlens.operators.reports import report_suite_long
from txnlens.operators.segment_monitor import segment_anomalies
from txnlens.plans import report_refresh
from txnlens.sinks.versions import VersionedTable
from txnlens.sources.landing_csv import bulk_load_landed_csv

DATA = os.environ["TEST_DATA_DIR"] + "/sf0.01"


@pytest.fixture(scope="module")
def ledger(spark):
    return spark.read.parquet(f"{DATA}/ledger.parquet")


def test_percentiles_stay_within_one_percent_for_any_range(spark, ledger, tmp_path):
    amounts = defaultdict(list)
    for r in ledger.where("timestamp is not null and amount_inr is not null").select("timestamp", "amount_inr").collect():
        amounts[r["timestamp"].date()].append(float(r["amount_inr"]))
    daily_summaries(ledger).write.parquet(f"{tmp_path}/days")
    for days in (1, 30, 1_000):
        rows = rolling_quantiles(spark.read.parquet(f"{tmp_path}/days"), days, [0.05, 0.5, 0.95]).collect()
        assert {r["day"] for r in rows} == set(amounts) and len(rows) == 3 * len(amounts)
        covered = {day: sorted(a for d, values in amounts.items() if 0 <= (day - d).days < days for a in values) for day in amounts}
        for r in rows:
            values, n, p = covered[r["day"]], r["amount_count"], r["probability"]
            assert n == len(values)
            low, high = max(1, math.floor((p - 0.01) * n)), min(n, math.ceil((p + 0.01) * n))
            assert values[low - 1] <= r["amount"] <= values[high - 1], (r, bisect.bisect(values, r["amount"]))


def test_versions_are_kept_restored_and_safe_from_failures(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k bigint, v string")
    table = VersionedTable(spark, str(tmp_path), rows.schema)
    assert table.current == 0
    assert (table.write(rows), table.write(table.read().where("k = 1"))) == (1, 2)
    with pytest.raises(Exception, match="stopped here"):
        table.write(rows.withColumn("v", F.raise_error(F.lit("stopped here"))))
    assert table.current == 2 and table.read().count() == 2 and table.read(1).count() == 3
    assert table.restore(1) == 3 and sorted(map(tuple, table.read().collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)
    assert [tuple(r) for r in table.changes(3).collect()] == [(3, "added", 1, 2, None)]
    table.write(table.read().distinct())
    assert [tuple(r) for r in table.changes(4).collect()] == [(4, "removed", 1, 1, "a")]


def test_later_days_never_change_earlier_rows(ledger):
    until = dt.date(2024, 6, 1)
    early = segment_anomalies(ledger.where(F.col("timestamp") < F.lit(until)))
    rows = segment_anomalies(ledger).where(F.col("day") < F.lit(until))
    assert early.count() > 0 and sorted(map(tuple, early.collect())) == sorted(map(tuple, rows.collect()))


def test_deviations_just_within_and_beyond_the_limit(spark):
    """Made-up days with 8 and 12 payments by turns, then one with 14."""
    counts = [8, 12] * 14
    spread = math.sqrt(28 * 4 / 27)
    days = [(dt.datetime(2024, 1, 1) + dt.timedelta(days=i), "P2P") for i, n in enumerate([*counts, 14]) for _ in range(n)]
    rows = spark.createDataFrame(days, "timestamp timestamp_ntz, transaction_type string")
    others = ("merchant_category", "sender_state", "sender_age_group", "device_type", "network_type")
    rows = rows.withColumns({c: F.lit(None).cast("string") for c in others} | {"fraud_flag": F.lit(True)})
    assert 1.96 < 4 / spread < 1.97
    for deviations, expected in ((1.96, True), (1.97, False)):
        found = segment_anomalies(rows, deviations=deviations).collect()
        assert [(r["measure"], r["observed"], r["expected"], r["is_anomaly"]) for r in sorted(found)] == [("fraud_count", 14, 10.0, expected), ("transaction_count", 14, 10.0, expected)]
    assert segment_anomalies(rows.limit(0)).count() == 0


@pytest.mark.parametrize("least", [1, 10, 300])
def test_released_combinations_are_common(ledger, least):
    released = anonymised_release(ledger, least)
    assert released.groupBy(*IDENTIFYING).count().where(F.col("count") < least).count() == 0
    assert ledger.count() - released.count() < least


def test_refreshed_reports_equal_a_full_run(spark, tmp_path):
    lines = spark.read.parquet(f"{DATA}/csv_landing.parquet")
    rows = bulk_load_landed_csv(lines)[0]
    calendar = calendar_columns(F.col("timestamp"))
    full = report_suite_long(rows.withColumns({c: calendar[c] for c in ("hour_of_day", "day_of_week", "is_weekend")}))
    expected = [tuple(r) for r in full.collect()]
    out = str(tmp_path)
    assert report_refresh.current_reports(spark, out).count() == 11
    part = lambda i: lines.where(F.crc32("file_name") % 3 == i)
    read = [report_refresh.refresh_reports(df, out) for df in (part(2), part(0), lines, lines)]
    assert sum(read) == lines.select("file_name").distinct().count() and read[-1] == 0
    leftover = spark.read.parquet(f"{out}/groups").drop("batch")  # of a refresh that stopped before its files were logged
    leftover.write.parquet(f"{out}/groups/batch=stopped")
    assert_same_rows(report_refresh.current_reports(spark, out), full.columns, expected)
