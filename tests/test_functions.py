from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from filmstrata.functions.bits import bit_mask, has_bit
from filmstrata.functions.json_text import json_strings
from filmstrata.functions.times import period_index, utc_date
from filmstrata.functions.values import (
    comma_list,
    distinct_items,
    plain_decimal,
    plain_integer,
    present,
)
from tests.support import configured, create_df


def apply_column_function(spark, column_fn, inputs, data_type="string") -> dict:
    df = create_df(spark, f"value {data_type}", [(value,) for value in inputs]).select(
        column_fn(F.col("value"))
    )
    return {value: row[0] for value, row in zip(inputs, df.collect(), strict=True)}


def test_only_exact_null_marker_and_empty_string_become_null(spark):
    expected = dict.fromkeys([None, "", "\\N"]) | {
        text: text for text in [" ", " \\N", "\\n", "NA", "null", "a\\N"]
    }
    assert apply_column_function(spark, present, expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_plain_integers(spark, ansi):
    valid = {
        "007": 7,
        "+40": 40,
        "  -3 ": -3,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "0" * 30 + "1": 1,
    }
    invalid = [
        "2147483648",
        "3.0",
        "1e3",
        "1,204",
        "90 min",
        "\t5",
        "5\n",
        "- 5",
        "+",
        "١",
        "\N{NBSP}5",
        "",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_column_function(spark, plain_integer, expected) == expected


def test_parses_only_plain_decimals(spark):
    invalid = [
        "7,5",
        "7.",
        ".5",
        "1e1",
        "NaN",
        "Infinity",
        "7f",
        "0x10",
        "7.5\n",
        "\\N",
    ]
    expected = {
        "7.5": 7.5,
        " +8 ": 8.0,
        "-0.25": -0.25,
        "011.50": 11.5,
    } | dict.fromkeys(invalid)
    assert apply_column_function(spark, plain_decimal, expected) == expected


def test_comma_lists_keep_all_items_until_deduplicated(spark):
    expected = {
        ",b,,a,b,": ["", "b", "", "a", "b", ""],
        "a,\\N": ["a", "\\N"],
        "\\N": None,
        "": None,
    }
    assert apply_column_function(spark, comma_list, expected) == expected
    expected = {",b,,a,b, a": ["b", "a", " a"], ",": [], None: None}
    assert (
        apply_column_function(
            spark, lambda text: distinct_items(comma_list(text)), expected
        )
        == expected
    )


def test_parses_only_strict_json_string_arrays(spark):
    # The malformed JSON is synthetic test data.
    invalid = [
        "[]",
        '["cut',
        '["a",]',
        '["a",1]',
        "[null]",
        "['a']",
        '["a"] x',
        '[["a"]]',
        '["\\x"]',
        '["a\tb"]',
        "a",
    ]
    valid = {
        ' [ "a" ,"" ]\n': ["a", ""],
        '["\\"\\u00e9\\n\\/"]': ['"é\n/'],
        '["\\ud83c\\udfac"]': ["\U0001f3ac"],
    }
    long_input = {
        '["'
        + "x\\\\" * 50_000
        + '"'
        + ',"y"' * 50_000
        + "]": ["x\\" * 50_000]
        + ["y"] * 50_000
    }
    expected = valid | long_input | dict.fromkeys(invalid)
    assert apply_column_function(spark, json_strings, expected) == expected


def test_dates_and_periods_use_utc_regardless_of_session_time_zone(spark):
    month_end = datetime(2026, 1, 31, 23, 59, tzinfo=UTC)
    pre_epoch = datetime(1969, 12, 31, 23, 59, tzinfo=UTC)
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        dates = apply_column_function(
            spark, utc_date, [month_end, pre_epoch], "timestamp"
        )
        hours = apply_column_function(
            spark,
            lambda ts: period_index(ts, timedelta(hours=1)),
            [pre_epoch],
            "timestamp",
        )
    assert dates == {month_end: date(2026, 1, 31), pre_epoch: date(1969, 12, 31)}
    assert hours == {pre_epoch: -1}


def test_sets_and_detects_bits_in_64_bit_mask(spark):
    bits = apply_column_function(
        spark,
        lambda index: has_bit(
            bit_mask(F.lit(63)).bitwiseOR(bit_mask(F.lit(65))), index
        ),
        range(64),
        "int",
    )
    assert [index for index, is_set in bits.items() if is_set] == [1, 63]
