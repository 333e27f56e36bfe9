"""White-space handling with Unicode semantics.

Spark's ``trim`` removes only the ASCII space. Review text and identifiers
carry tabs, line breaks and other Unicode spaces, so these helpers use
regular expressions with Unicode character classes (``(?U)``), where ``\\s``
is the Unicode White_Space property.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ONLY_SPACE = r"(?U)^\s*$"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and Unicode spaces included)."""
    return F.regexp_replace(_col(col), _EDGE_SPACE, "")


def is_blank(col: Column | str) -> Column:
    """True for empty or white-space-only text, null for null text."""
    return _col(col).rlike(_ONLY_SPACE)


def is_blank_or_null(col: Column | str) -> Column:
    c = _col(col)
    return c.isNull() | c.rlike(_ONLY_SPACE)


def first_field(col: Column | str) -> Column:
    """First white-space-separated field, or null when there is none."""
    field = F.regexp_extract(_col(col), r"(?U)^\s*(\S+)", 1)
    return F.when(field != "", field)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
