"""Text normalisation with the white-space set of Python's ``str.strip``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: ASCII white space, the information separators 0x1C-0x1F,
# NEL, NO-BREAK SPACE and the Unicode space separators, line and paragraph separators.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_TRIM_PATTERN = rf"\A{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\z"


def strip_white(c: Column) -> Column:
    """Remove leading and trailing white space, including tabs, newlines and Unicode spaces."""
    return F.regexp_replace(c, _TRIM_PATTERN, "")


def strip_upper(c: Column) -> Column:
    """Trim white space and upper-case by Unicode rules; null stays null."""
    return F.upper(strip_white(c))
