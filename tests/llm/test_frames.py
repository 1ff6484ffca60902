import random

from pyspark.sql import functions as F

from filmstrata.llm.frames import extract_substrings, split_by_bloom_filter
from tests.support import bag, create_df

SPANS_SCHEMA = "text string, spans array<struct<start: long, end: long>>"


def test_substrings_match_python_slices_across_chunks_and_multibyte_characters(spark):
    rng = random.Random(0)
    boundaries = [0, 1, 255, 256, 257, 511, 512, 1023, 1024, 1500]
    spans = [(start, end) for start in boundaries for end in boundaries]
    texts = [
        "".join(rng.choices("a é😀\n\r\x00\x85\u2028", k=length))
        for length in (0, 1, 256, 1024, 1100)
    ]
    result_df = create_df(
        spark, SPANS_SCHEMA, [(text, spans) for text in texts]
    ).select(extract_substrings("text", "spans"))
    assert bag(result_df) == bag(
        ([text[start:end] for start, end in spans],) for text in texts
    )


def test_empty_or_null_spans_return_no_substrings(spark):
    result_df = create_df(spark, SPANS_SCHEMA, [("text", []), ("text", None)]).select(
        extract_substrings("text", "spans")
    )
    assert bag(result_df) == bag([([],), (None,)])


def test_bloom_filter_matches_all_keys_including_null_with_few_false_positives(spark):
    df = spark.range(5000).select(F.nullif("id", F.lit(0)).alias("id"))
    keys_df = df.where("id IS NULL OR id % 10 = 0")
    candidates, non_matches = map(bag, split_by_bloom_filter(df, keys_df, "id"))
    assert candidates + non_matches == bag(df)
    assert bag(keys_df) <= candidates
    assert candidates.total() < 800
