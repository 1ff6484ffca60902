from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from filmstrata.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    folded,
    make_empty_documents,
    make_edge_case_documents,
)
from tests.support import bag, get_query_plan

TEXTS = ["Same", "same", "Same", "ÉÉ", "éé", "same ", "four", *["hot"] * 60]


def brute_force(rows, choose, normalise=lambda text: text or ""):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalise(text)].append(doc_id)
    for ids in groups.values():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from ((doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids)


def test_keeps_smallest_id_among_duplicates(spark, large):
    marked_df = mark_exact_duplicates(documents(spark, TEXTS))
    assert bag(marked_df.drop("digest")) == bag(brute_force(enumerate(TEXTS), min))
    assert "Python" not in get_query_plan(marked_df)


def test_case_folding_is_ascii_only(spark):
    marked_df = mark_exact_duplicates(
        documents(spark, TEXTS), keep="largest", fold_case=True
    )
    assert bag(marked_df.drop("digest")) == bag(
        brute_force(enumerate(TEXTS), max, folded)
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    expected = list(brute_force(enumerate(TEXTS), min))
    assert bag(
        mark_exact_duplicates(documents(spark, TEXTS), content_hash=F.length).drop(
            "digest"
        )
    ) == bag(expected)
    deduplicated_df = drop_exact_duplicates(
        documents(spark, TEXTS), content_hash=F.length
    )
    assert bag(deduplicated_df.select("doc_id")) == bag(
        row[:1] for row in expected if row[3]
    )


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_handles_edge_case_rows(spark, keep, choose):
    expected = list(brute_force((row[:2] for row in EDGE_CASE_ROWS), choose))
    assert bag(
        mark_exact_duplicates(make_edge_case_documents(spark), keep=keep).drop("digest")
    ) == bag(expected)
    expected_ids = {row[0] for row in expected if row[3]}
    expected_rows = {
        (*row, *CLASHING_COLUMNS) for row in EDGE_CASE_ROWS if row[0] in expected_ids
    }
    assert bag(
        drop_exact_duplicates(make_edge_case_documents(spark), keep=keep)
    ) == bag(expected_rows)


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(make_empty_documents(spark)).isEmpty()
    assert drop_exact_duplicates(make_empty_documents(spark)).isEmpty()
