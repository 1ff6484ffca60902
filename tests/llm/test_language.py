import numpy as np
import pytest

from filmstrata.llm.arrays import lengths_to_offsets
from filmstrata.llm.language import fit_language_identifier
from filmstrata.llm.viterbi import decode_best_spans
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    make_empty_documents,
    make_edge_case_documents,
)
from tests.support import bag, create_df

ENGLISH = (
    "the weather is fine and the children are playing with their friends in the garden"
)
GERMAN = (
    "das Wetter ist schön und die Kinder spielen mit ihren Freunden draußen im Garten"
)
RUSSIAN = "погода хорошая и дети играют со своими друзьями в саду"


@pytest.fixture(scope="module")
def identifier(spark):
    labelled_rows = [
        (ENGLISH, "en"),
        (ENGLISH, "en"),
        (GERMAN, "de"),
        (RUSSIAN, "ru"),
        (None, "fr"),
        (GERMAN, None),
    ]
    return fit_language_identifier(
        create_df(spark, "text string, lang string", labelled_rows)
    )


def best_path_score(scores: np.ndarray, penalty: int) -> int:
    totals = np.zeros(scores.shape[1], np.int64)
    for step_scores in scores:
        totals = np.maximum(totals, totals.max() - penalty) + step_scores
    return totals.max()


@pytest.mark.parametrize("penalty", [0, 7, 60, 5000])
def test_decoded_spans_form_optimal_viterbi_path(penalty):
    offsets = lengths_to_offsets(np.array([0, 1, 700, 0, 128, 3, 1500, 0]))
    scores = (
        np.random.default_rng(penalty)
        .integers(-9, 9, (offsets[-1], 4))
        .astype(np.int32)
    )
    spans, states = decode_best_spans(scores, offsets, penalty)
    path = np.repeat(states, np.diff(spans))
    for start, end in zip(offsets, offsets[1:]):
        doc_path = path[start:end]
        total = scores[
            np.arange(start, end), doc_path
        ].sum() - penalty * np.count_nonzero(np.diff(doc_path))
        assert total == best_path_score(scores[start:end], penalty)


def test_splits_multilingual_text_into_spans(spark, identifier):
    text = f" {GERMAN}\n{RUSSIAN} {ENGLISH} 😀 {ENGLISH}"
    row = (
        identifier.identify(documents(spark, ["ä", text]).coalesce(1))
        .where("doc_id = 1")
        .first()
    )
    spans = [(span.lang, text[span.start : span.end]) for span in row.lang_spans]
    assert spans == [("de", GERMAN), ("ru", RUSSIAN), ("en", f"{ENGLISH} 😀 {ENGLISH}")]
    assert row.lang_pred == "en"
    assert row.score == pytest.approx(
        2 * sum(map(str.isalpha, ENGLISH)) / sum(map(str.isalpha, text))
    )


def test_single_foreign_word_starts_span_only_if_script_differs(spark, identifier):
    rows = identifier.identify(
        documents(spark, [f"{ENGLISH} und {ENGLISH}", f"{ENGLISH} и {ENGLISH}"])
    ).collect()
    assert [[span.lang for span in row.lang_spans] for row in sorted(rows)] == [
        ["en"],
        ["en", "ru", "en"],
    ]


def test_rejects_texts_without_known_letters(spark, identifier):
    docs_df = documents(spark, ["123 ... 😀", "日本語の文", GERMAN.upper(), RUSSIAN])
    rows = sorted(
        identifier.identify(docs_df).select("doc_id", "lang_pred", "score").collect()
    )
    assert [row[1:] for row in rows] == [("und", 0), ("en", 0), ("de", 1), ("ru", 1)]
    assert bag(identifier.accepted(docs_df).select("doc_id")) == bag([(2,), (3,)])
    assert bag(identifier.accepted(docs_df, languages=["ru"]).select("doc_id")) == bag(
        [(3,)]
    )


def test_handles_edge_case_rows(spark):
    model = fit_language_identifier(make_edge_case_documents(spark))
    expected = [
        (row[0], "und" if row[0] in (1, 2, 3) else "en") for row in EDGE_CASE_ROWS
    ]
    assert bag(
        model.identify(make_edge_case_documents(spark)).select("doc_id", "lang_pred")
    ) == bag(expected)
    assert bag(model.accepted(make_edge_case_documents(spark))) == bag(
        (*row, *CLASHING_COLUMNS) for row in EDGE_CASE_ROWS[3:]
    )


def test_fit_and_identify_handle_empty_input(spark, identifier):
    empty_model = fit_language_identifier(make_empty_documents(spark))
    docs_df = documents(spark, [ENGLISH, "123"])
    assert bag(empty_model.identify(docs_df).select("lang_pred", "score")) == {
        ("und", 0): 2
    }
    assert bag(empty_model.accepted(docs_df)) == bag([(0, ENGLISH)])
    assert identifier.identify(make_empty_documents(spark)).collect() == []


def test_fits_all_languages_when_count_exceeds_task_capacity(spark):
    labelled_rows = [(chr(0x4E00 + i) * 5, f"lang{i}") for i in range(40)] * 2
    df = create_df(spark, "text string, lang string", labelled_rows).coalesce(1)
    assert bag(
        fit_language_identifier(df).identify(df).select("text", "lang_pred")
    ) == bag(labelled_rows)


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_identifier(
            create_df(spark, "text string, lang string", [("a", "en"), ("b", "de")]),
            max_languages=1,
        )
