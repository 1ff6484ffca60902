import random

import pytest

import corpus_pipeline
from filmstrata.llm.pieces import decode
from filmstrata.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    edited,
    make_empty_documents,
    make_edge_case_documents,
    random_words,
)
from tests.support import bag, create_df

STAGES = dict(corpus_pipeline.STAGES)
ALL_DOC_IDS = [row[0] for row in EDGE_CASE_ROWS]


def test_pipeline_filters_deduplicates_mixes_and_encodes(spark, tmp_path):
    rng = random.Random(1)
    texts = [" ".join(random_words(rng, 200)) for _ in range(12)]
    texts += ["12345 !!!", texts[0].upper(), " ".join(edited(rng, texts[1].split(), 2))]
    rows = [
        (doc_id, text, "en", "books" if doc_id in (2, 3) else "web")
        for doc_id, text in enumerate(texts)
    ]
    create_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    output_rows = decode(
        corpus_pipeline.run(spark, str(tmp_path)), Vocabulary.load()
    ).collect()
    ids = [row.doc_id for row in output_rows]
    assert set(ids) == {*range(1, 12), 13}
    assert len(ids) == 18 and ids.count(2) == ids.count(3) == 2
    assert all(row.decoded == texts[row.doc_id] for row in output_rows)


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", ALL_DOC_IDS[3:]),
        ("exact_dedup", [2, 3, 4, 5, 6, 6, None, -7]),
        ("near_dedup", ALL_DOC_IDS),
        ("piece_encoding", ALL_DOC_IDS),
    ],
)
def test_stage_handles_edge_case_rows(spark, name, ids):
    result_df = STAGES[name](spark, make_edge_case_documents(spark), "")
    assert bag(result_df.select("doc_id")) == bag(zip(ids))
    assert (
        name == "piece_encoding"
        or result_df.columns == make_edge_case_documents(spark).columns
    )


def test_source_mix_samples_each_edge_case_row_once_or_twice(spark):
    input_rows = bag(make_edge_case_documents(spark))
    assert (
        input_rows
        <= bag(STAGES["source_mix"](spark, make_edge_case_documents(spark), ""))
        <= input_rows + input_rows
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_empty_documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
