"""0/1 indicator rules for multi-response letters and yes answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalis.functions.text import col_of, strip_text


def option_flag(c: Column | str, letter: str) -> Column:
    """1 if the letter set holds ``letter`` (case-sensitive); missing gives 0."""
    return F.coalesce(F.instr(col_of(c), letter) > 0, F.lit(False)).cast("int")


def yes_flag(c: Column | str, yes: str = "1") -> Column:
    """1 if the stripped answer is exactly the yes code; anything else is 0."""
    return F.coalesce(strip_text(col_of(c).cast("string")) == yes, F.lit(False)).cast("int")
