"""Outcome label and the formula score used to check evaluation operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalis.functions.text import col_of

LOW_WEIGHT_GRAMS_MALE = 2500     # cutoff when the child's sex code is 1
LOW_WEIGHT_GRAMS_OTHER = 2400    # cutoff for any other sex code, null included
WEIGHT_CODES_FROM = 9000         # weights at or above this are survey codes (9996, 9998)


def low_weight(grams: Column | str, sex: Column | str,
               male_cutoff: float = LOW_WEIGHT_GRAMS_MALE,
               other_cutoff: float = LOW_WEIGHT_GRAMS_OTHER) -> Column:
    """1 if the weight is under the sex-specific cutoff, else 0; null weight gives null."""
    g, s = col_of(grams), col_of(sex)
    cutoff = F.when(s == 1, F.lit(male_cutoff)).otherwise(F.lit(other_cutoff))
    return F.when(g.isNotNull(), (g < cutoff).cast("int"))


def low_weight_simple(grams: Column | str, cutoff: float = LOW_WEIGHT_GRAMS_MALE) -> Column:
    """1 if the weight is under one cutoff (the frame label used by model checks)."""
    return (col_of(grams) < F.lit(cutoff)).cast("int")


def prenatal_score(visits: Column | str, cap: int = 20, unknown_code: int = 98) -> Column:
    """Stand-in risk score from prenatal visits: ``(cap - v) / cap``.

    ``v`` is the visit count capped at ``cap``; null and the unknown code count as 0,
    so fewer visits mean a higher score. It carries real signal and many ties, which
    is what the evaluation operators must handle.
    """
    v = col_of(visits)
    v = F.when(v.isNull() | (v == unknown_code), F.lit(0)).otherwise(F.least(v, F.lit(cap)))
    return ((F.lit(cap) - v) / F.lit(float(cap))).cast("double")
