"""Strict parsing of JSON embedded in feed fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON grammar for a non-empty array of strings. Possessive quantifiers keep matching linear and
# avoid stack overflows on very long values. A surrogate escape is valid only as part of a pair.
_SPACE = r"[ \t\n\r]*+"
_CODE_POINT = r"\\u(?i:d[89ab][0-9a-f]{2})\\u(?i:d[c-f][0-9a-f]{2})|\\u(?i:(?!d[89a-f])[0-9a-f]{4})"
_STRING = rf'{_SPACE}"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|{_CODE_POINT})*+"{_SPACE}'
_STRING_ARRAY = rf"\A{_SPACE}\[{_STRING}(?:,{_STRING})*+\]{_SPACE}\z"


def json_strings(text: Column) -> Column:
    """Parse a JSON array of strings, returning null for an empty array or any other input.

    ``from_json`` alone would also accept single quotes, numbers and text after the closing bracket.
    """
    return F.when(text.rlike(_STRING_ARRAY), F.from_json(text, "array<string>"))
