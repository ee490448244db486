"""Column expressions shared by the operators; all run inside Spark's generated code."""

from txnlens.functions.parsing import csv_fields, parse_flag_lenient, parse_timestamp_text, unquote_csv_field
from txnlens.functions.rounding import exact_ratio_round, round_half_even, round_whole_half_away
from txnlens.functions.text import strip_upper, strip_white

__all__ = [
    "csv_fields",
    "exact_ratio_round",
    "parse_flag_lenient",
    "parse_timestamp_text",
    "round_half_even",
    "round_whole_half_away",
    "strip_upper",
    "strip_white",
    "unquote_csv_field",
]
