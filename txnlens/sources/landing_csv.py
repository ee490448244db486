"""Parse CSV files that were landed one record per row.

A landing table holds ``(file_name, line_no, line)``: the rows of one ``file_name`` form one
file in ``line_no`` order, line 1 is its header, and each ``line`` is one whole record (a
quoted field may hold commas, doubled quotes and line breaks).  Records are split with a
regular expression inside Spark's generated code -- no Python runs per row -- and every
record is parsed independently, so the work spreads over all tasks however the files are
sized.  Headers are matched to their records with a join on ``file_name``; a header table
has one row per file, and Spark chooses a broadcast or a shuffle join by its size.

Both readers return ``(rows, rejects)``; rejects keep ``file_name``, ``line_no`` and a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlens.functions.parsing import (
    CSV_NULL_TOKENS,
    FALSE_WORDS,
    TRUE_WORDS,
    csv_fields,
    csv_record_is_well_formed,
    parse_amount_text,
    unquote_csv_field,
)
from txnlens.schema import INPUT_COLUMNS, STORED_SCHEMA, STORED_TEXT_LIMITS

REJECT_COLUMNS = ("file_name", "line_no", "reason")


def _split(lines: DataFrame) -> DataFrame:
    return lines.select(
        "file_name",
        "line_no",
        "line",
        csv_record_is_well_formed(F.col("line")).alias("_well_formed"),
        csv_fields(F.col("line")).alias("_raw"),
    )


def _value(raw: Column, null_tokens: tuple[str, ...]) -> Column:
    """Unquote a raw field; an unquoted field equal to a null token becomes null."""
    quoted = raw.startswith('"')
    return F.when(quoted, unquote_csv_field(raw)).when(raw.isin(*null_tokens), F.lit(None).cast("string")).otherwise(raw)


def parse_landed_csv(lines: DataFrame, columns: tuple[str, ...] = INPUT_COLUMNS) -> DataFrame:
    """Every record below a header: file_name, line_no, why it is rejected (or null), and ``columns``.

    Unquoted ``''``, ``NA``, ``N/A``, ``NULL``, ``null``, ``NaN`` and ``None`` are null.
    ``amount_inr`` is read as double, ``fraud_flag`` as boolean (``true``/``false`` in any
    case), everything else as text.  A record with an unterminated quote, a field count other
    than its header's, or an unreadable amount or flag is rejected.
    """
    split = _split(lines)
    headers = split.where(F.col("line_no") == 1).select(
        "file_name", F.transform("_raw", lambda x: unquote_csv_field(x)).alias("_header")
    )
    body = split.where(F.col("line_no") > 1).join(headers, "file_name", "left")
    values = F.transform("_raw", lambda x: _value(x, CSV_NULL_TOKENS))
    body = body.withColumn("_values", values)
    text = {}
    for c in columns:
        pos = F.array_position(F.col("_header"), F.lit(c))
        text[c] = F.when(pos > 0, F.try_element_at(F.col("_values"), pos.cast("int")))
    amount = parse_amount_text(text["amount_inr"])
    flag_word = F.lower(text["fraud_flag"])
    flag = F.when(flag_word == "true", F.lit(True)).when(flag_word == "false", F.lit(False))
    reason = (
        F.when(F.col("_header").isNull(), F.lit("missing_header"))
        .when(~F.col("_well_formed"), F.lit("unterminated_quote"))
        .when(F.size("_raw") != F.size("_header"), F.lit("field_count"))
        .when(text["amount_inr"].isNotNull() & amount.isNull(), F.lit("bad_amount"))
        .when(text["fraud_flag"].isNotNull() & flag.isNull(), F.lit("bad_flag"))
    )
    return body.select(
        "file_name",
        "line_no",
        reason.alias("_reason"),
        *[(amount if c == "amount_inr" else flag if c == "fraud_flag" else text[c]).alias(c) for c in columns],
    )


def read_landed_csv(lines: DataFrame, columns: tuple[str, ...] = INPUT_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Rows and rejects of headed CSV files, fields matched to ``columns`` by header name."""
    parsed = parse_landed_csv(lines, columns)
    rows = parsed.where(F.col("_reason").isNull()).select(*columns)
    rejects = parsed.where(F.col("_reason").isNotNull()).select("file_name", "line_no", F.col("_reason").alias("reason"))
    return rows, rejects


# Accepted forms of typed fields in a bulk load.
BULK_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d{1,6})?\z"
BULK_AMOUNT_PATTERN = r"^[+-]?(?:\d+(?:\.\d{0,2})?|\.\d{1,2})\z"
BULK_AMOUNT_LIMIT = 10**8
BULK_FLAG_WORDS = TRUE_WORDS + FALSE_WORDS


def bulk_load_landed_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Load headed CSV files by position into the typed stored schema.

    Header names are ignored: the 14 fields of a record fill the first 14 stored columns in
    order, and the stored calendar columns stay null.  Only an unquoted empty field is null.
    A record is rejected for a field count other than 14, an unterminated quote, a value not
    of its column's type, text longer than its declared limit, or a null id or time.
    """
    split = _split(lines).where(F.col("line_no") > 1)
    # Extract every field once: the generator below is a boundary the optimiser does not
    # inline through, so later expressions read plain columns instead of re-splitting the
    # record for each reference.
    fields = F.struct(
        F.size("_raw").alias("_n"),
        *[_value(F.try_element_at(F.col("_raw"), F.lit(i + 1)), ("",)).alias(c) for i, c in enumerate(INPUT_COLUMNS)],
    )
    split = split.select("file_name", "line_no", "_well_formed", F.inline(F.array(fields)))
    text = {c: F.col(c) for c in INPUT_COLUMNS}
    ts_text, amt_text, flag_text = text["timestamp"], text["amount_inr"], text["fraud_flag"]
    ts = F.when(ts_text.rlike(BULK_TIMESTAMP_PATTERN), ts_text.try_cast("timestamp_ntz"))
    amt_ok = amt_text.rlike(BULK_AMOUNT_PATTERN)
    amount = F.when(amt_ok, amt_text.try_cast("decimal(12,2)"))
    amount = F.when(F.abs(amount) < BULK_AMOUNT_LIMIT, amount.cast("decimal(10,2)"))
    word = F.lower(flag_text)
    flag = F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))
    too_long = F.lit(None).cast("string")
    for c, limit in reversed(list(STORED_TEXT_LIMITS.items())):
        if c in text and c not in ("timestamp",):
            too_long = F.when(F.length(text[c]) > limit, F.lit(f"too_long_{c}")).otherwise(too_long)
    reason = (
        F.when(~F.col("_well_formed"), F.lit("unterminated_quote"))
        .when(F.col("_n") != len(INPUT_COLUMNS), F.lit("field_count"))
        .when(text["transaction_id"].isNull(), F.lit("null_transaction_id"))
        .when(ts_text.isNull(), F.lit("null_timestamp"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
        .when(amt_text.isNotNull() & amount.isNull(), F.lit("bad_amount"))
        .when(flag_text.isNotNull() & flag.isNull(), F.lit("bad_flag"))
        .otherwise(too_long)
    )
    typed = {"timestamp": ts, "amount_inr": amount, "fraud_flag": flag}
    cols = []
    for f in STORED_SCHEMA.fields:
        if f.name in typed:
            cols.append(typed[f.name].cast(f.dataType).alias(f.name))
        elif f.name in text:
            cols.append(text[f.name].alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    parsed = split.select("file_name", "line_no", reason.alias("_reason"), *cols)
    rows = parsed.where(F.col("_reason").isNull()).select(*STORED_SCHEMA.names)
    rejects = parsed.where(F.col("_reason").isNotNull()).select("file_name", "line_no", F.col("_reason").alias("reason"))
    return rows, rejects
