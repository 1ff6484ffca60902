"""Parsers for feed fields: null markers, plain numbers and comma-separated lists.

These expressions never fail on malformed input, whether or not the session runs in ANSI mode.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_MARKER = "\\N"

TEXT = "string"
INTEGER = "int"
DECIMAL = "float"
LIST = "array<string>"
NUMERIC_TYPES = (INTEGER, DECIMAL)

# A cast alone is too lenient: it also accepts 1e3, NaN, 7f and numbers padded with tabs.
_PLAIN_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_PLAIN_DECIMAL = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def present(text: Column | str) -> Column:
    """Replace empty strings and exact matches of the null marker with null."""
    text = _to_column(text)
    return F.when(~text.isin("", NULL_MARKER), text)


def plain_integer(text: Column | str) -> Column:
    """Parse digits with an optional sign as a 32-bit integer, returning null for anything else."""
    text = _to_column(text)
    return F.when(text.rlike(_PLAIN_INTEGER), text.try_cast(INTEGER))


def plain_decimal(text: Column | str, data_type: str = DECIMAL) -> Column:
    """Parse digits with an optional sign and fraction as ``data_type``, returning null for anything else."""
    text = _to_column(text)
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(data_type))


def to_decimal_string(df: DataFrame, column: str) -> Column:
    """Return a column as a plain decimal string, or null if invalid. Floats use their shortest round-trip form."""
    text = F.col(column)
    if dict(df.dtypes)[column] != TEXT:
        fixed_point = F.format_string("%.50f", text.cast(TEXT).cast("double"))
        text = F.regexp_replace(fixed_point, r"\.?0+\z", "")
    return F.when(text.rlike(_PLAIN_DECIMAL), F.trim(text))


def comma_list(text: Column | str) -> Column:
    """Split on commas, keeping empty and duplicate items. Return null for a missing value."""
    return F.split(present(text), ",")


def distinct_items(items: Column | str) -> Column:
    """Remove empty strings and duplicates from an array, preserving first-occurrence order."""
    return F.array_distinct(F.array_remove(items, ""))


def coalesce_array(items: Column | str) -> Column:
    return F.coalesce(items, F.array())


_PARSERS = {
    TEXT: present,
    INTEGER: plain_integer,
    DECIMAL: plain_decimal,
    LIST: comma_list,
}


def parse(text: Column | str, data_type: str) -> Column:
    """Parse feed text as ``data_type``, returning null for missing or invalid values."""
    return _PARSERS[data_type](text)


def is_invalid_number(text: Column | str, data_type: str) -> Column:
    """Check whether ``text`` is present but cannot be parsed as the numeric ``data_type``."""
    return present(text).isNotNull() & parse(text, data_type).isNull()
