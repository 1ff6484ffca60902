"""Test the corpus queries against the sample tables."""

import hashlib

import pytest

from filmstrata.llm import queries
from filmstrata.llm.__main__ import main
from filmstrata.llm.definitions import load_corpus_sql
from tests.comparison import assert_matches_sql
from tests.llm.test_personal_data import RULES, brute_force


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copies,
        queries.near_copies,
        queries.repeated_passages,
        queries.nearest_embeddings,
    ],
)
def test_query_matches_reference_sql(spark, sample, query):
    assert assert_matches_sql(
        query(spark, sample.folder), load_corpus_sql(query.__name__), sample.folder
    )


def test_source_mix_targets_match_reference_sql(spark, sample):
    mix_df = queries.source_mix(spark, sample.folder)
    assert assert_matches_sql(
        mix_df.select(mix_df.columns[:4]),
        load_corpus_sql("source_targets"),
        sample.folder,
    )
    for _, source_pdf in mix_df.toPandas().groupby("source"):
        assert (
            abs(source_pdf.taken.sum() - source_pdf.target.max())
            <= source_pdf["size"].max() / 2
        )
        assert (source_pdf.taken <= 2 * source_pdf["size"]).all()


def test_language_model_beats_sql_unigram_baseline_on_held_out_documents(spark, sample):
    scores_df = queries.language_model_scores(spark, sample.folder)
    assert assert_matches_sql(
        scores_df.drop("score", "perplexity"),
        load_corpus_sql("unigram_scores"),
        sample.folder,
    )
    model_score, baseline_score = (
        scores_df.where("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    )
    assert baseline_score < model_score < 0


def test_identifies_languages_of_held_out_documents(spark, sample):
    predictions_df = queries.predicted_languages(spark, sample.folder)
    joined_pdf = predictions_df.join(
        queries.read_table(spark, sample.folder, "documents"), "doc_id"
    ).toPandas()
    assert (
        joined_pdf.score.between(0, 1).all() and 0.2 < joined_pdf.held_out.mean() < 0.3
    )
    assert (joined_pdf.lang_pred == joined_pdf.lang)[joined_pdf.held_out].mean() > 0.98


def test_encoding_is_lossless_for_all_documents(spark, sample):
    assert (
        queries.sampled_segmentations(spark, sample.folder)
        .selectExpr("every(lossless)")
        .first()[0]
    )


def test_pii_spans_match_brute_force_and_clean_documents_are_unchanged(spark, sample):
    spans_df = queries.personal_data_spans(spark, sample.folder)
    for row in spans_df.join(
        queries.read_table(spark, sample.folder, "documents"), "doc_id", "right"
    ).collect():
        expected = brute_force(row.text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert [row[f"n_{kind}"] for kind in RULES] == [
            sum(span[0] == kind for span in expected) for kind in RULES
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialised_spans.encode()
        ).hexdigest() and row.spans.startswith(serialised_spans)
        assert expected or (row.spans, row.sanitised) == ("", row.text)


def test_job_runs_from_cli(spark, sample, tmp_path):
    main(
        [
            "formatted_conversations",
            "--tables",
            sample.folder,
            "--output",
            str(tmp_path / "chat"),
        ]
    )
    conversation_ids_df = (
        queries.read_table(spark, sample.folder, "conversations")
        .select("conv_id")
        .distinct()
    )
    assert (
        spark.read.parquet(str(tmp_path / "chat")).where("in_order").count()
        == conversation_ids_df.count()
    )
