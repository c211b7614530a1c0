"""Banding expressions: ages, credit scores, debt-to-income ratios.

Each band table lists (lower bound inclusive, label) in ascending order; a
value takes the label of the last bound it reaches, NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Client age bands, by current age; 65 falls into the top band.
AGE_BANDS = [
    (None, "<18"),
    (18, "18-24"),
    (25, "25-34"),
    (35, "35-44"),
    (45, "45-54"),
    (55, "55-64"),
    (65, ">65"),
]

# Credit score bands.
SCORE_BANDS = [
    (None, "<580"),
    (580, "580-669"),
    (670, "670-739"),
    (740, "740-799"),
    (800, "800+"),
]

# Debt-to-income bands; exactly zero debt is `none`.
DTI_BANDS = [
    (None, "<1"),
    (1, "1-2"),
    (2, "2-3"),
    (3, ">=3"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(c: Column | str, bands: list[tuple[float | None, str]]) -> Column:
    """Label of the highest band whose lower bound ``c`` reaches; NULL for NULL."""
    x = _col(c)
    expr = None
    for lower, label in reversed(bands):
        cond = x.isNotNull() if lower is None else (x >= lower)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def age_band(c: Column | str) -> Column:
    """``<18``, ``18-24``, ``25-34``, ``35-44``, ``45-54``, ``55-64`` or ``>65`` (65 included)."""
    return band(c, AGE_BANDS)


def score_band(c: Column | str) -> Column:
    """``<580``, ``580-669``, ``670-739``, ``740-799`` or ``800+``."""
    return band(c, SCORE_BANDS)


def dti_band(ratio: Column | str) -> Column:
    """``none`` for 0, else ``<1``, ``1-2``, ``2-3`` or ``>=3``; NULL for NULL."""
    r = _col(ratio)
    return F.when(r == 0, F.lit("none")).otherwise(band(r, DTI_BANDS))


def age_band_sql(col: str) -> str:
    """DuckDB expression equal to ``age_band``, for oracle queries."""
    parts = " ".join(f"WHEN {col} >= {lower} THEN '{label}'"
                     for lower, label in reversed(AGE_BANDS) if lower is not None)
    return f"CASE {parts} WHEN {col} IS NOT NULL THEN '{AGE_BANDS[0][1]}' END"
