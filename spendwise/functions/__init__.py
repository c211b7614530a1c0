"""Column expressions, each ``Column -> Column`` and built from Spark built-ins."""

from spendwise.functions.bands import age_band, dti_band, score_band
from spendwise.functions.calendar import (
    age_at, calendar_date, days_since, epoch_micros, month_end, month_index,
    month_of, month_year_end, parse_month_year, year_of,
)
from spendwise.functions.money import (
    currency_code, format_percent, growth_ratio, is_unreadable_money,
    parse_amount, safe_ratio,
)
from spendwise.functions.text import (
    cast_integer, integer_key, mask_card_number, normal_city, signed_integer,
    trim_spaces,
)

__all__ = [
    "age_band", "dti_band", "score_band", "age_at", "calendar_date", "days_since",
    "epoch_micros", "month_end", "month_index", "month_of", "month_year_end",
    "parse_month_year", "year_of", "currency_code", "format_percent",
    "growth_ratio", "is_unreadable_money", "parse_amount", "safe_ratio",
    "cast_integer", "integer_key", "mask_card_number", "normal_city",
    "signed_integer", "trim_spaces",
]
