import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from filmstrata.llm import language_model
from filmstrata.llm.pitman_yor import fit_language_model
from filmstrata.llm.seating import TableSampler
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    folded,
    make_empty_documents,
    make_edge_case_documents,
    words,
)
from tests.support import bag

END_TOKEN = None
DISCOUNT, STRENGTH = 0.8, 1.0


def tokens(text: str | None) -> list:
    return [*words(folded(text)), END_TOKEN]


def generate_markov_text(rng: random.Random, length: int) -> str:
    """Generate text whose word IDs usually increment, so each word strongly predicts the next."""
    word_ids = [rng.randrange(30)]
    while len(word_ids) < length:
        word_ids.append(
            (word_ids[-1] + 1) % 30
            if rng.random() < 0.7
            else int(30 * rng.random() ** 2)
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


class Restaurant:
    """Reference Chinese restaurant process sampler that adds or removes one customer at a time."""

    def __init__(
        self, rng: random.Random, parent: "Restaurant | None", uniform: float = 0.0
    ):
        self.draw = rng
        self.parent = parent
        self.uniform = uniform
        self.tables = defaultdict(list)
        self.table_count = 0
        self.customers = 0

    def new_table(self, word) -> float:
        return (STRENGTH + DISCOUNT * self.table_count) * (
            self.parent.chance(word) if self.parent else self.uniform
        )

    def chance(self, word) -> float:
        discounted_count = sum(size - DISCOUNT for size in self.tables[word])
        return (discounted_count + self.new_table(word)) / (STRENGTH + self.customers)

    def move(self, word, delta: int) -> None:
        sizes = self.tables[word]
        weights = (
            [*(size - DISCOUNT for size in sizes), self.new_table(word)]
            if delta > 0
            else [*sizes, 0]
        )
        table = self.draw.choices(range(len(weights)), weights)[0]
        self.tables[word] = [
            size
            for size in np.add([*sizes, 0], np.eye(len(weights))[table] * delta)
            if size
        ]
        self.customers += delta
        if len(self.tables[word]) != len(sizes):
            self.table_count += delta
            if self.parent:
                self.parent.move(word, delta)


def reference_scores(
    training: list[str], texts: list[str], sweeps: int = 40
) -> list[float]:
    rng = random.Random(0)
    bigrams = [
        pair for text in training for pair in pairwise([END_TOKEN, *tokens(text)])
    ]
    parent = Restaurant(rng, None, 1 / (len({word for _, word in bigrams}) + 1))
    restaurants = defaultdict(lambda: Restaurant(rng, parent))
    prob_sums = Counter()
    eval_bigrams = [list(pairwise([END_TOKEN, *tokens(text)])) for text in texts]
    for sweep in range(sweeps):
        for context, word in bigrams:
            for delta in (-1, 1) if sweep else (1,):
                restaurants[context].move(word, delta)
        if sweep >= sweeps // 2:
            prob_sums.update(
                {
                    (u, w): restaurants[u].chance(w)
                    for pairs in eval_bigrams
                    for u, w in pairs
                }
            )
    return [
        sum(math.log10(prob_sums[pair] / (sweeps // 2)) for pair in pairs)
        for pairs in eval_bigrams
    ]


@pytest.fixture(scope="module")
def training():
    rng = random.Random(5)
    return [generate_markov_text(rng, 40) for _ in range(40)]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(documents(spark, training), shard_bytes=400)


def test_table_counts_follow_chinese_restaurant_process():
    """Four customers can be partitioned into one to four tables in 1, 7, 6 and 1 ways, respectively."""
    discount, weight, num_samples = 0.5, 1.5, 200_000
    pair_weight = 1 - discount
    triple_weight = (1 - discount) * (2 - discount)
    unnormalised_probs = np.array(
        [
            triple_weight * (3 - discount),
            4 * triple_weight + 3 * pair_weight**2,
            6 * pair_weight,
            1,
        ]
    ) * weight ** np.arange(4)
    table_counts = TableSampler(discount).draw(
        np.full(num_samples, 4), np.full(num_samples, weight), np.random.default_rng(0)
    )
    assert np.bincount(table_counts)[1:] / num_samples == pytest.approx(
        unnormalised_probs / unnormalised_probs.sum(), abs=0.005
    )


@pytest.mark.parametrize("weight", [1e-6, 0.5, 30, 400, 1e4, 1e8])
def test_asymptotic_sampler_approximates_exact_sampler_for_large_counts(weight):
    sampler = TableSampler(DISCOUNT)
    sampler_args = (
        np.full(4000, 1024),
        np.full(4000, weight),
        np.random.default_rng(0),
    )
    exact = sampler.draw(*sampler_args)
    asymptotic = sampler.draw_crowded(*sampler_args)
    assert asymptotic.mean() == pytest.approx(exact.mean(), rel=0.04)
    assert asymptotic.std() == pytest.approx(
        exact.std(), rel=0.25, abs=0.02 * exact.mean()
    )


def test_scores_match_reference_sampler(spark, training, model):
    texts = [
        training[0],
        generate_markov_text(random.Random(6), 60),
        "w3 unknown w4 w5",
        "",
    ]
    scores = [
        row.score for row in sorted(model.score(documents(spark, texts)).collect())
    ]
    assert model.constants.shard_count > 10
    assert scores == pytest.approx(reference_scores(training, texts), rel=0.02, abs=0.1)


def test_model_beats_unigram_baseline_on_unseen_text_regardless_of_lookup_batch_size(
    spark, model, monkeypatch
):
    docs_df = documents(
        spark, [generate_markov_text(random.Random(seed), 200) for seed in range(6)]
    )
    single_batch_rows = model.score(docs_df).collect()
    assert all(row.score > 0.7 * row.base_score for row in single_batch_rows)
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / 201))
        for row in single_batch_rows
    )
    monkeypatch.setattr(language_model, "_TOKENS_PER_LOOKUP", 10)
    assert bag(model.score(docs_df)) == bag(single_batch_rows)


def test_model_is_independent_of_partitioning(spark, training, model):
    refitted_model = fit_language_model(
        documents(spark, training[::-1]).repartition(5), shard_bytes=400
    )
    assert refitted_model.constants == model.constants
    assert sorted(refitted_model.table.collect()) == sorted(model.table.collect())


def test_handles_edge_case_rows(spark):
    counts = Counter(
        token for row in EDGE_CASE_ROWS if row[3] == "books" for token in tokens(row[1])
    )
    fitted_model = fit_language_model(
        make_edge_case_documents(spark).where("source = 'books'"), burn_in=0, samples=1
    )
    rows = fitted_model.score(
        make_edge_case_documents(spark), carry=["doc_id", "text"]
    ).collect()
    assert bag(row[:2] for row in rows) == bag(row[:2] for row in EDGE_CASE_ROWS)
    assert (fitted_model.constants.tokens, fitted_model.constants.words) == (
        counts.total(),
        len(counts),
    )
    smoothed_total = counts.total() + len(counts) + 1
    for row in rows:
        token_counts = [counts[token] for token in tokens(row.text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 1) / smoothed_total) for count in token_counts),
            rel=1e-10,
        )
        assert -math.inf < row.score < 0


def test_fit_and_score_handle_empty_input(spark, model):
    row = (
        fit_language_model(make_empty_documents(spark), burn_in=0, samples=1)
        .score(documents(spark, ["a b"]))
        .first()
    )
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
    assert model.score(make_empty_documents(spark)).isEmpty()
