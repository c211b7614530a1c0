"""Text expressions: trimming, integer keys, city normal forms, card masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer key: digits only, leading zeros allowed.
DIGITS_PATTERN = r"^[0-9]+\z"
# A plain signed base-10 integer as written in a CSV field.
SIGNED_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
MASK_CHAR = "*"
VISIBLE_DIGITS = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove outer U+0020 spaces only; tabs and other white space stay."""
    return F.btrim(_col(c), F.lit(" "))


def integer_key(c: Column | str, type_name: str = "int") -> Column:
    """Digits-only text as an integer (``0735`` gives 735); anything else or overflow gives NULL."""
    text = _col(c)
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast(type_name))


def signed_integer(c: Column | str, type_name: str = "bigint") -> Column:
    """A plain signed integer in range of ``type_name``; NULL otherwise (``45487.0``, ``x1``)."""
    text = _col(c)
    return F.when(text.rlike(SIGNED_INTEGER_PATTERN), text.try_cast(type_name))


def cast_integer(c: Column | str) -> Column:
    """Cast to int without raising: bad text gives NULL."""
    return _col(c).try_cast("int")


def normal_city(c: Column | str) -> Column:
    """City normal form: outer white space removed, Unicode lower case, accents kept."""
    return F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))


def mask_card_number(c: Column | str) -> Column:
    """Every character but the last four becomes ``*``; four or fewer stay; NULL stays NULL."""
    x = _col(c)
    n = F.char_length(x)
    masked = F.concat(F.repeat(F.lit(MASK_CHAR), n - VISIBLE_DIGITS),
                      F.substring(x, -VISIBLE_DIGITS, VISIBLE_DIGITS))
    return F.when(n <= VISIBLE_DIGITS, x).otherwise(masked)
