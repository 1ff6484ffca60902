import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from filmstrata.llm.mixing import plan_mix, prose_quality
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    words,
)
from tests.support import bag, create_df


def reference_mix_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    targets, uncapped_sources = {}, set(sizes)
    while uncapped_sources:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        capped_sources = {
            source
            for source in uncapped_sources
            if budget_per_weight * weights[source] > max_epochs * sizes[source]
        }
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weights[source]
                for source in uncapped_sources
            }
        targets |= {source: max_epochs * sizes[source] for source in capped_sources}
        uncapped_sources -= capped_sources
    return targets


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    sources = rng.choices(
        ["Z", "a", "hot", "\uffff", "😀", None], [1, 12, 30, 6, 12, 3], k=900
    )
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, "w " * rng.randint(1, 20), "en", source)
            for doc_id, source in enumerate(sources)
        ],
    )


def test_sampled_sizes_are_close_to_capped_source_targets(skewed, large):
    rows = (
        plan_mix(skewed, (5, 2, 1), total_share=1.5, max_epochs=2).decisions().collect()
    )
    sizes = Counter()
    for row in skewed.collect():
        sizes[row.source] += len(words(row.text))
    weights = dict(zip(["Z", "a", "hot", "\uffff", "😀", None], [5, 2, 1] * 2))
    for source, target in reference_mix_targets(
        sizes, weights, 1.5 * sizes.total(), 2
    ).items():
        source_rows = [row for row in rows if row.source == source]
        epochs = target // sizes[source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 10
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 2)}


def test_mix_depends_on_seed_but_not_partitioning(skewed):
    def collect_mix(df, seed):
        return bag(
            plan_mix(df, {"hot": 3, None: 1}, total_share=0.3, seed=seed).documents()
        )

    baseline = collect_mix(skewed, 0)
    assert baseline == collect_mix(skewed.repartition(7), 0) != collect_mix(skewed, 1)
    assert {row[3] for row in baseline} == {"hot", None}


def test_samples_documents_in_proportion_to_quality(spark):
    docs_df = spark.range(30_000).select(
        F.col("id").alias("doc_id"),
        F.lit("w").alias("text"),
        F.lit("s").alias("source"),
    )
    quality = F.get(F.lit([4.0, 1.0, None]), (F.col("doc_id") % 3).cast("int"))
    mixed_df = plan_mix(docs_df, [1], total_share=0.05, quality=quality).documents()
    sample_counts = Counter(row.doc_id % 3 for row in mixed_df.collect())
    assert sample_counts.total() == 1500
    assert 3.2 < sample_counts[0] / sample_counts[1] < 4.6
    assert not sample_counts[2]


def test_symbols_lower_quality_score(spark):
    scored_df = documents(spark, ["Plain words.", "buy$$$ | now!!", None]).select(
        "doc_id", prose_quality("text")
    )
    prose_score, spam_score, null_score = (
        quality for _, quality in sorted(scored_df.collect())
    )
    assert prose_score == null_score == 1 > 0.1 > spam_score > 0


def test_handles_edge_case_rows(spark):
    mix = plan_mix(
        make_edge_case_documents(spark), (5, 2, 1), total_share=3, max_epochs=2
    )
    assert bag(mix.documents()) == bag(
        [(*row, *CLASHING_COLUMNS) for row in EDGE_CASE_ROWS] * 2
    )
    assert bag(mix.decisions().select("doc_id", "taken")) == bag(
        (row[0], 2 * len(words(row[1]))) for row in EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(spark):
    mix = plan_mix(make_empty_documents(spark), [1])
    assert mix.decisions().isEmpty() and mix.documents().isEmpty()


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(make_empty_documents(spark), [1, -1])
