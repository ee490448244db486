"""Jobs over landed records: one clean table from several sources, and what became of each record."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.operators import cleaning
from txnlens.runtime import stage
from txnlens.schema import INPUT_COLUMNS, KEY_COLUMNS
from txnlens.sources.json_bodies import read_api_responses
from txnlens.sources.landing_csv import parse_landed_csv, read_landed_csv


@dataclass
class Consolidation:
    """The clean table, and the rows set aside because their ids contradict each other."""

    table: DataFrame
    contradicting: DataFrame


def multi_source_consolidate(spark: SparkSession, lines: DataFrame, responses: DataFrame, out_dir: str) -> Consolidation:
    """Transactions from landed CSV files and API responses as one clean table, one row for each id.

    Both sources are cleaned together, so repeats are found and amount fences are computed across
    them.  Cleaning can make rows equal that were not before; one of them stays.  If different rows
    are left for one id, nobody can tell which is right: all of them go to ``quarantine/ids``.
    Malformed records and rejected responses go to ``quarantine/records`` and ``quarantine/responses``.
    A second delivery of the same file or response adds only repeats, hence changes nothing.
    """
    rows, bad_records = read_landed_csv(lines)
    more, bad_responses = read_api_responses(responses)
    bad_records.write.mode("overwrite").parquet(f"{out_dir}/quarantine/records")
    bad_responses.write.mode("overwrite").parquet(f"{out_dir}/quarantine/responses")

    both = rows.unionByName(more.select(*INPUT_COLUMNS))
    cleaned = cleaning.dedup_exact(cleaning.clean_table(both, work_dir=f"{out_dir}/work").table)
    cleaned = stage(cleaned, f"{out_dir}/work/cleaned")
    kept = cleaning.drop_repeated_ids(cleaned)
    contradicting = cleaned.join(kept, "transaction_id", "left_anti").select(*cleaned.columns)
    return Consolidation(stage(kept, f"{out_dir}/table"), stage(contradicting, f"{out_dir}/quarantine/ids"))


def landed_record_trace(lines: DataFrame, out_dir: str) -> DataFrame:
    """What cleaning does with each landed CSV record: file_name, line_no, transaction_id, outcome.

    The outcome is the first that applies of ``header``, ``malformed``, ``duplicate`` (an earlier
    record, by file name and line, reads the same), ``missing_key``, ``outlier`` and ``loaded``.  The
    trace is written to ``out_dir/trace``.

    Copies are found by one grouped aggregate that keeps each group's earliest place, so a record with
    very many copies is combined before the shuffle.
    """
    parsed = stage(parse_landed_csv(lines), f"{out_dir}/work/parsed")
    place = F.struct("file_name", "line_no")
    first = parsed.where("_reason is null").groupBy(*INPUT_COLUMNS).agg(F.min(place).alias("place"))
    lacks_key = F.greatest(*[F.col(k).isNull() for k in KEY_COLUMNS])
    amount = F.when(~F.isnan("amount_inr"), F.col("amount_inr"))
    first = stage(first.select("place.*", lacks_key.alias("lacks_key"), F.coalesce(amount, F.lit(0.0)).alias("amount")), f"{out_dir}/work/first")

    fences = cleaning.iqr_fences(first.where("not lacks_key"), "amount") or (0.0, 0.0)
    outcome = F.when(F.col("lacks_key"), "missing_key").when(F.col("amount").between(*map(F.lit, fences)), "loaded").otherwise("outlier")
    traced = parsed.join(first.select("file_name", "line_no", outcome.alias("outcome")), ["file_name", "line_no"], "left")
    malformed = F.col("_reason").isNotNull()
    traced = traced.select(
        "file_name",
        "line_no",
        F.when(~malformed, F.col("transaction_id")).alias("transaction_id"),
        F.when(malformed, "malformed").otherwise(F.coalesce("outcome", F.lit("duplicate"))).alias("outcome"),
    )
    headers = lines.where("line_no = 1").select("file_name", "line_no", F.lit(None).cast("string").alias("transaction_id"), F.lit("header").alias("outcome"))
    return stage(traced.unionByName(headers), f"{out_dir}/trace")
