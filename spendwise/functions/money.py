"""Money text: currency symbol and exact decimal value.

Money arrives as text such as ``$25.92`` or ``$-20.00``. The rule:

* a first character ``$`` means currency ``USD``;
* any other first character that is not a digit, ``+``, ``-`` or ``.`` is
  itself the currency (``€5`` gives ``€``);
* otherwise there is no symbol and the currency is NULL.

The value is the text after the symbol (all of it when there is none), read
as a plain signed decimal and rounded half up to two places. Anything else -
thousands separators, a second symbol, exponents, spaces, empty text - gives
NULL. Every expression here is a built-in Spark expression, so it runs inside
whole-stage code generation and never raises, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendwise.schemas import MONEY

# A leading character that marks a currency symbol: not a digit, sign or dot.
SYMBOL_PATTERN = r"^([^0-9+.\-])"
# A plain signed decimal: optional sign, digits with an optional fraction, or a bare fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DOLLAR = "$"
DOLLAR_CODE = "USD"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_symbol(c: Column | str) -> Column:
    """The leading currency symbol, `''` when there is none, NULL for NULL."""
    return F.regexp_extract(_col(c), SYMBOL_PATTERN, 1)


def currency_code(c: Column | str) -> Column:
    """Currency of a money text: ``USD`` for ``$``, another symbol as is, else NULL."""
    sym = money_symbol(c)
    return F.when(sym == DOLLAR, F.lit(DOLLAR_CODE)).when(sym != "", sym)


def money_digits(c: Column | str) -> Column:
    """The text after the currency symbol (the whole text when there is none)."""
    return F.regexp_replace(_col(c), SYMBOL_PATTERN, "")


def parse_amount(c: Column | str, max_chars: int | None = None) -> Column:
    """Money text to ``decimal(18,2)``, rounded half up; NULL when unreadable.

    ``max_chars`` optionally keeps only that many characters after the
    symbol, to reproduce figures of an older pipeline that cut values short;
    by default the whole value is parsed.
    """
    digits = money_digits(c)
    if max_chars is not None:
        digits = F.substring(digits, 1, max_chars)
    return F.when(digits.rlike(PLAIN_DECIMAL_PATTERN), digits.try_cast(MONEY))


def is_unreadable_money(c: Column | str) -> Column:
    """True for present money text that the money rule cannot read."""
    return _col(c).isNotNull() & parse_amount(c).isNull()


def growth_ratio(current: Column | str, previous: Column | str) -> Column:
    """``(current - previous) / previous`` as a double.

    The difference is taken exactly in decimal, then divided as doubles; a
    NULL or zero base gives NULL.
    """
    cur, prev = _col(current), _col(previous)
    return F.try_divide((cur - prev).cast("double"), prev.cast("double"))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, NULL for a NULL or zero denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def format_percent(c: Column | str, decimals: int = 2) -> Column:
    """A fraction as percentage text with fixed decimals: 0.125 -> ``12.50%``; NULL stays NULL."""
    x = _col(c)
    return F.when(x.isNotNull(), F.format_string(f"%.{decimals}f%%", x.cast("double") * 100))


# --- the same rule in DuckDB SQL, for oracle queries ------------------------

def money_symbol_sql(col: str) -> str:
    """DuckDB expression for the leading currency symbol ('' when there is none)."""
    return f"(CASE WHEN regexp_matches({col}, '^[^0-9+.\\-]') THEN substr({col}, 1, 1) ELSE '' END)"


def parse_amount_sql(col: str) -> str:
    """DuckDB expression equal to ``parse_amount`` for a text column."""
    sym = money_symbol_sql(col)
    rest = f"(CASE WHEN {sym} <> '' THEN substr({col}, 2) ELSE {col} END)"
    return (f"(CASE WHEN regexp_full_match({rest}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({rest} AS DECIMAL(18,2)) END)")


def currency_code_sql(col: str) -> str:
    """DuckDB expression equal to ``currency_code`` for a text column."""
    sym = money_symbol_sql(col)
    return f"(CASE WHEN {sym} = '$' THEN 'USD' WHEN {sym} <> '' THEN {sym} END)"
