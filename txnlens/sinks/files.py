"""Lossless file writers.

Spark's CSV and JSON defaults lose information: the CSV writer trims white space and escapes
quotes with a backslash, both cut timestamps to milliseconds, and the JSON writer drops null
fields.  The options below keep values exact, so reading back with the same schema (see
``sources.files``) returns the same rows.  Output is a folder of part files, written in
parallel by every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Options shared by the CSV writer and reader: null is an unquoted empty field, an empty
# string is a quoted one ("").
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": _TS,
    "timestampNTZFormat": _TS,
}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}

# The reader gives a quoted empty field this marker instead of "" (which it would confuse
# with null); text columns turn the marker back into "" after reading.
EMPTY_MARKER = "\u0000empty\u0000"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": EMPTY_MARKER}

# Options shared by the JSON writer and reader.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": _TS,
    "timestampNTZFormat": _TS,
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", encoding: str = "UTF-8") -> None:
    """A headed CSV folder; quotes are doubled, padding and microseconds kept, null is empty."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("encoding", encoding).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON Lines records with null fields kept and ISO timestamps to the microsecond."""
    df.write.mode(mode).options(**JSON_OPTIONS).json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple[str, ...] = ()) -> None:
    """Parquet, optionally partitioned into ``column=value`` folders."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


WRITERS = {"csv": write_csv, "json": write_json, "parquet": write_parquet}


def write_format(df: DataFrame, path: str, fmt: str, mode: str = "overwrite") -> None:
    """Write ``df`` as csv, json or parquet."""
    if fmt not in WRITERS:
        raise ValueError(f"unsupported format {fmt!r}")
    WRITERS[fmt](df, path, mode)
