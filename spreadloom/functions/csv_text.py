"""Column expressions that parse the CSV text of a series file into lines, fields, dates and numbers.

Each file has its own header, whereas Spark's CSV reader applies one header to all files and would
silently swap columns. None of these expressions raises an error on malformed input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    trim,
    try_to_date,
    when,
)

from spreadloom.functions.numbers import null_if_not_finite

# Header names that identify the date column, in order of preference.
DATE_HEADERS = ("DATE", "date", "observation_date")

_BYTE_ORDER_MARK = "\ufeff"
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_lines(content: Column) -> Column:
    """Split text into non-empty lines, stripping any leading byte-order mark."""
    text = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    lines = split(replace(text, lit("\r\n"), lit("\n")), "\n")
    return array_remove(lines, "")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. The costlier regex runs only on lines containing a quote."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def find_date_column_index(header: Column) -> Column:
    """Return the zero-based index of the date column, or 0 if no header name matches."""
    positions = [nullif(array_position(header, name), lit(0)) for name in DATE_HEADERS]
    return (coalesce(*positions, lit(1)) - 1).cast("int")


def get_field(fields: Column, index: Column) -> Column:
    """Return the field at ``index``, or null if it is empty or out of bounds."""
    field = get(fields, index)
    return when(field != "", field)


def parse_date(text: Column, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse a date as YYYY-MM-DD or with a fallback Spark date pattern; return null if invalid.

    A plain cast would also accept ``2024-06``. Formats are never inferred: ``01/02`` is ambiguous.
    """
    text = trim(text)
    iso_date = when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
    return coalesce(
        iso_date, *[try_to_date(text, pattern) for pattern in fallback_formats]
    )


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number or return null. A plain cast would accept ``1.5d`` and ``NaN``."""
    text = trim(text)
    return when(
        text.rlike(_DECIMAL_PATTERN), null_if_not_finite(text.try_cast("double"))
    )


def classify_line(line: Column) -> Column:
    """Classify a parsed line as ``bad_date``, ``missing`` (blank or a dot), ``bad_value`` or ``ok``."""
    return (
        when(line["obs_date"].isNull(), "bad_date")
        .when(line["value"].isNotNull(), "ok")
        .when(~trim(line["value_text"]).isin("", "."), "bad_value")
        .otherwise("missing")
    )
