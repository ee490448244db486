"""Parsing of raw text: timestamps, boolean flags and CSV records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlens.functions.text import strip_white

# Accepted event-time text: a date, optionally followed by a space or 'T', a time and up to
# six fraction digits.  Anything else (day-first dates, zones, junk) does not parse.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)?\z"

# Flag words read as true and as false, compared after trimming and lower-casing.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

# Unquoted CSV field values that stand for a missing value.
CSV_NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "None")

# One CSV field: a double-quoted field (holding commas, line breaks, doubled quotes), an
# unquoted field that does not start with a quote, or nothing.
# Repeats are possessive: a field's end is never in doubt, and long records need no deep stack.
_CSV_FIELD = r'"(?:[^"]|"")*+"|[^,"][^,]*+|'
CSV_RECORD_PATTERN = rf"^(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*+\z"
_CSV_FIELD_AFTER_COMMA = rf",({_CSV_FIELD})"


def parse_timestamp_text(text: Column) -> Column:
    """Text to a zone-less timestamp; impossible dates and other forms become null."""
    return F.when(text.rlike(TIMESTAMP_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def parse_amount_text(text: Column) -> Column:
    """Text to a double; a type suffix as in ``12.5d`` makes it unreadable, hence null."""
    return F.when(~text.rlike(r"[0-9.][dDfF]\s*\z"), text.try_cast("double"))


def parse_flag_lenient(flag: Column, dtype_name: str = "string") -> Column:
    """A never-null boolean: recognised true words are true, everything else false.

    Booleans pass through with null as false; numbers are true when non-zero.
    """
    if dtype_name == "boolean":
        return F.coalesce(flag, F.lit(False))
    if dtype_name in ("tinyint", "smallint", "int", "bigint", "float", "double") or dtype_name.startswith("decimal"):
        return F.coalesce(flag != 0, F.lit(False))
    word = F.lower(strip_white(flag.cast("string")))
    return F.coalesce(word.isin(*TRUE_WORDS), F.lit(False))


def parse_flag_strict(flag: Column) -> Column:
    """True for a true word, false for a false word, null for anything else."""
    word = F.lower(strip_white(flag))
    return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))


def csv_record_is_well_formed(line: Column) -> Column:
    """True when the record splits into fields with every quote terminated."""
    return line.rlike(CSV_RECORD_PATTERN)


def csv_fields(line: Column) -> Column:
    """The raw (still quoted) fields of a well-formed CSV record, as an array of strings."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD_AFTER_COMMA), 1)


def csv_field_is_quoted(field: Column) -> Column:
    return field.startswith('"')


def unquote_csv_field(field: Column) -> Column:
    """Strip the surrounding quotes of a quoted field and undouble inner quotes."""
    return F.when(
        field.startswith('"'),
        F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"$', 1), '""', '"'),
    ).otherwise(field)
