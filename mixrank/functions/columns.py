"""Column expressions shared by the operators. All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() understands it: ASCII white
# space, the separators of category Z, and the information separators.
_WS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"


def nan_to_null(c: Column | str) -> Column:
    """NaN stands for a missing value on input."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def strip_unicode(c: Column | str) -> Column:
    """Trim leading and trailing Unicode white space (tabs and no-break spaces too)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def is_blank(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (strip_unicode(c) == "")


def minmax(c: Column | str, lo: float | None, hi: float | None) -> Column:
    """Scale to [0, 1] with fitted bounds; a constant column gives 1."""
    c = F.col(c) if isinstance(c, str) else c
    if lo is None or hi is None:
        return F.lit(0.0)
    if hi == lo:
        return F.lit(1.0)
    return (c - F.lit(lo)) / F.lit(hi - lo)


def first_argmax(arr: Column, k: int) -> Column:
    """0-based index of the first maximum of a length-k array."""
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def parse_timestamp_strict(c: Column | str) -> Column:
    """Read text as a UTC timestamp when the whole text has one of the forms
    yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm:ssZ or yyyy-MM-dd; otherwise null.
    Impossible dates are null too."""
    c = F.col(c) if isinstance(c, str) else c
    d = r"[0-9]"
    date = rf"{d}{{4}}-{d}{{2}}-{d}{{2}}"
    time = rf"{d}{{2}}:{d}{{2}}:{d}{{2}}"
    return (
        F.when(c.rlike(rf"^{date} {time}$"), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(c.rlike(rf"^{date}T{time}Z$"), F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")))
        .when(c.rlike(rf"^{date}$"), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))
    )
