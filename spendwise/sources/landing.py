"""Landed transaction CSV files, delivered as one row per text line.

``landing_lines`` holds (file_name, line_no, line). Parsing is row-wise and
stays inside the JVM: a line is split at commas outside double quotes, quotes
are removed (a doubled quote inside is one quote), and fields bind by
position to the declared record layout. Headers (line 1), blank lines and
files cut short (ending ``.partial``, landed again whole later) give no
records. Nothing is inferred: every field has a declared type and bad values
become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwise.functions.text import signed_integer
from spendwise.schemas import LANDING_FIELDS

PARTIAL_SUFFIX = ".partial"
# A comma and the field after it: quoted with doubled inner quotes, or up to the next comma.
# A quote inside an unquoted field, as in O"Fallon, is an ordinary character. Possessive
# repetitions take no stack, so a field can be of any length.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
QUOTED_FIELD = r'^"[\s\S]*"\z'
# A calendar date, optionally followed by a space and a time of day.
DATE_TEXT = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
             r"( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?\z")

# Declared type of each landed field; text fields stay as written.
FIELD_TYPES = {
    "id": "bigint",
    "date": "date",
    "client_id": "bigint",
    "card_id": "bigint",
    "amount": "string",
    "use_chip": "string",
    "merchant_id": "bigint",
    "merchant_city": "string",
    "merchant_state": "string",
    "zip": "int",
    "mcc": "int",
}


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.regexp_extract(field, r'^"([\s\S]*)"\z', 1), '""', '"')
    value = F.when(field.rlike(QUOTED_FIELD), inner).otherwise(field)
    return F.when(value != "", value)


def split_fields(line: Column) -> Column:
    """The unquoted fields of one CSV line, empty fields as NULL."""
    # With a comma before the first field too, no match is empty, so none moves the next one on.
    led = F.concat(F.lit(","), line)
    return F.transform(F.regexp_extract_all(led, F.lit(FIELD), 1), _unquote)


def parse_date_text(c: Column) -> Column:
    """``yyyy-MM-dd`` with an optional time of day to a date; NULL otherwise."""
    day = F.regexp_extract(c, DATE_TEXT, 1)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(day, "yyyy-MM-dd"))


def typed_field(name: str, text: Column) -> Column:
    """A landed field's text converted to its declared type (NULL when invalid)."""
    kind = FIELD_TYPES[name]
    if kind == "string":
        return text
    if kind == "date":
        return parse_date_text(text)
    return signed_integer(text, kind)


def record_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry records: not a header, not blank, not in a ``.partial`` file."""
    return lines.where(
        (F.col("line_no") > 1)
        & (F.trim(F.col("line")) != "")
        & ~F.col("file_name").endswith(PARTIAL_SUFFIX)
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (array of unquoted texts) and ``field_count``."""
    return (lines.withColumn("fields", split_fields(F.col("line")))
            .withColumn("field_count", F.size("fields")))


def typed_record_columns(fields: str = "fields") -> list[Column]:
    """The typed record columns, bound by position from the ``fields`` array."""
    arr = F.col(fields)
    return [typed_field(name, F.get(arr, i)).alias(name) for i, name in enumerate(LANDING_FIELDS)]


def parse_landing_lines(lines: DataFrame) -> DataFrame:
    """One typed record per record line, keyed by (file_name, line_no).

    Extra fields are ignored and missing ones are NULL; money stays text.
    """
    return with_fields(record_lines(lines)).select("file_name", "line_no", *typed_record_columns())
