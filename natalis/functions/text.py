"""Identifier cleaning and small text rules.

Survey ids arrive padded (``"   000123004  2"``), sometimes with a trailing tab;
they are compared only after stripping outer white space, Unicode spaces
included. ``trim`` removes spaces only, so a regular expression does it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: leading or trailing run of Unicode white space (tabs, NBSP, ...).
STRIP_PATTERN = r"(?U)^\s+|\s+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space; null stays null."""
    return F.regexp_replace(col_of(c), STRIP_PATTERN, "")


def blank_to_null(c: Column | str) -> Column:
    """Strip, and turn an empty result into null."""
    s = strip_text(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def parent_key(c: Column | str, n: int = 9) -> Column:
    """Household id of a woman: the first ``n`` characters of the stripped case id."""
    return F.substring(strip_text(c), 1, n)


def province_code(c: Column | str) -> Column:
    """District code -> province code: the last two characters become ``00``.

    Null, and codes shorter than two characters, give null.
    """
    s = strip_text(c)
    return F.when(F.length(s) >= 2,
                  F.concat(s.substr(F.lit(1), F.length(s) - 2), F.lit("00")))


def to_number(c: Column | str) -> Column:
    """Numeric coercion where junk becomes null (never an error under ANSI mode)."""
    return col_of(c).cast("string").try_cast("double")
