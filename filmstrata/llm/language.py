"""Word-level language identification for texts that may mix languages.

A word's script determines its candidate languages. Naive Bayes over its letter n-grams scores the
candidates, and Viterbi decoding with a language switch penalty groups the words into spans.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.arrays import (
    SLICE_BYTES,
    to_list_array,
    offsets_to_row_indices,
    row_sums,
    iter_row_slices,
)
from filmstrata.llm.frames import with_row_struct, write_scratch_table
from filmstrata.llm.letters import (
    NUM_FEATURES,
    MAX_NGRAM_LENGTH,
    NO_LETTER,
    NUM_SCRIPT_CODES,
    Spelling,
    script_table,
)
from filmstrata.llm.viterbi import decode_best_spans
from filmstrata.llm.words import Words

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: long, end: long, lang: string>>"
_POINTS_PER_NAT = 256
_SMOOTHING = 0.02
_MIN_SCRIPT_FRACTION = 0.01
_EXCLUDED_SCORE = -(1 << 28)
_LANGUAGES_IN_MEMORY = 16
_MAX_SCORED_BYTES = 4 << 20


def _counts_to_batches(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for lang, lang_counts in counts.items():
        feature_ids = np.flatnonzero(lang_counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(feature_ids)),
                "feature": feature_ids,
                "times": lang_counts[feature_ids],
            }
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language within a partition. Scripts are counted as additional features."""
    script_lookup, counts = script_table(), {}
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            if lang not in counts and len(counts) == _LANGUAGES_IN_MEMORY:
                yield from _counts_to_batches(counts)
                counts = {}
            lang_counts = counts.setdefault(
                lang, np.zeros(NUM_FEATURES + NUM_SCRIPT_CODES, np.int64)
            )
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for rows in iter_row_slices(texts):
                words, frequencies = pc.value_counts(
                    Words.of(texts[rows]).strings()
                ).flatten()
                spelling = Spelling.of(words, script_lookup)
                frequencies = np.asarray(frequencies)[spelling.word_of]
                for ngrams in spelling.features:
                    np.add.at(lang_counts, ngrams, frequencies)
                np.add.at(lang_counts[NUM_FEATURES:], spelling.scripts, frequencies)
    yield from _counts_to_batches(counts)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Naive Bayes language classifier, with ``languages`` ordered by descending frequency.

    ``points[feature, language]`` holds the quantized log-likelihood ratios, and ``written_in[script, language]``
    marks the scripts each language uses.
    """

    languages: tuple[str, ...]
    points: np.ndarray
    written_in: np.ndarray

    @classmethod
    def from_counts(
        cls,
        languages: tuple[str, ...],
        ngram_counts: np.ndarray,
        script_counts: np.ndarray,
    ) -> "LanguageIdentifier":
        probs = ngram_counts / np.maximum(ngram_counts.sum(axis=0), 1)
        mean_probs = probs.mean(axis=1, keepdims=True)
        # Smooth towards the mean of all languages to avoid favouring those with little training data.
        lift = (
            np.divide(probs, mean_probs, out=np.ones_like(probs), where=mean_probs > 0)
            * (1 - _SMOOTHING)
            + _SMOOTHING
        )
        weights = np.rint(np.log(lift) * _POINTS_PER_NAT / MAX_NGRAM_LENGTH).astype(
            np.int16
        )
        script_counts[NO_LETTER] = 0
        return cls(
            languages or (UNDETERMINED,),
            weights,
            script_counts > _MIN_SCRIPT_FRACTION * script_counts.sum(axis=0),
        )

    def _word_scores(
        self, words: Words, script_lookup: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's per-language scores, its letter count, and whether any language uses its script."""
        encoded = words.strings().dictionary_encode()
        spelling = Spelling.of(encoded.dictionary, script_lookup)
        scores = row_sums(
            sum(self.points.take(ngrams, axis=0) for ngrams in spelling.features),
            spelling.offsets,
        )
        candidates = self.written_in[spelling.first_scripts]
        has_known_script = candidates.any(axis=1)
        scores = np.where(
            candidates,
            scores.clip(_EXCLUDED_SCORE // 2, -_EXCLUDED_SCORE),
            _EXCLUDED_SCORE * has_known_script[:, None],
        )
        letter_counts = row_sums(spelling.scripts != NO_LETTER, spelling.offsets)
        word_idx = np.asarray(encoded.indices)
        return (
            scores.astype(np.int32).take(word_idx, axis=0),
            letter_counts.take(word_idx),
            has_known_script.take(word_idx),
        )

    def _label(
        self, texts: pa.Array, script_lookup: np.ndarray, switch_penalty: float
    ) -> pa.Array:
        words = Words.of(texts)
        word_scores, letter_counts, has_known_script = self._word_scores(
            words, script_lookup
        )
        spans, span_language = decode_best_spans(
            word_scores, words.offsets, round(switch_penalty * _POINTS_PER_NAT)
        )
        first_spans = np.searchsorted(spans, words.offsets)
        text_idx = offsets_to_row_indices(first_spans)

        letters_per_lang = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            letters_per_lang,
            (text_idx, span_language),
            row_sums(letter_counts * has_known_script, spans),
        )
        best_lang = letters_per_lang.argmax(axis=1)
        total_letters = row_sums(letter_counts, words.offsets)
        lang_scores = row_sums(
            row_sums(word_scores, spans)
            * (span_language == best_lang[text_idx])[:, None],
            first_spans,
        )
        normalizer = np.exp(
            (lang_scores - lang_scores.max(axis=1, keepdims=True)) / _POINTS_PER_NAT
        ).sum(axis=1)
        score = letters_per_lang.max(axis=1) / np.maximum(total_letters, 1) / normalizer

        output_spans = np.flatnonzero(total_letters[text_idx])
        byte_offsets = np.stack(
            [
                words.bounds[text_idx],
                words.starts[spans[:-1]],
                words.ends[spans[1:] - 1],
            ]
        )[:, output_spans]
        text_start, start, end = byte_offsets - np.searchsorted(
            np.flatnonzero(words.data & 0xC0 == 0x80), byte_offsets
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        fields = [
            start - text_start,
            end - text_start,
            labels.take(span_language[output_spans]),
        ]
        labelled_spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        predicted = labels.take(
            np.where(total_letters > 0, best_lang, len(self.languages))
        )
        fields = [
            predicted,
            score,
            to_list_array(labelled_spans, np.searchsorted(output_spans, first_spans)),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "lang_spans"])

    def verdict(self, text: Column, *, switch_penalty: float = 12.0) -> Column:
        """Return the prediction as a struct of the three columns that ``identify`` adds."""

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            script_lookup = script_table()
            for texts in batches:
                for rows in iter_row_slices(
                    texts, min(SLICE_BYTES, _MAX_SCORED_BYTES // len(self.languages))
                ):
                    yield self._label(texts[rows], script_lookup, switch_penalty)

        return predict_language(F.make_valid_utf8(text))

    def identify(
        self, documents: DataFrame, *, switch_penalty: float = 12.0
    ) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``lang_spans``, predicted from the full ``text`` and no other column.

        A new span starts only if it gains more than ``switch_penalty`` nats per switch. Span offsets are in
        code points, end exclusive. ``lang_pred`` is the language whose spans cover the most letters, with ties
        going to the more frequent language. ``score`` is the fraction of letters in those spans multiplied by
        the language's probability over them.

        Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model is empty.
        Texts in an unknown script get the most frequent language with score 0. Rows are classified
        independently, including duplicates. Existing columns are preserved unless an output has the same name.
        """
        prediction = self.verdict(F.col("text"), switch_penalty=switch_penalty)
        return documents.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score", "lang_spans")}
        )

    def accepted(
        self,
        documents: DataFrame,
        *,
        min_score: float = 0.3,
        languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` (default: any) with a score of at least ``min_score``.

        Rows are returned unchanged. If the model is empty and ``languages`` is None, only texts without
        letters are dropped.
        """
        if languages is None and self.languages == (UNDETERMINED,):
            return documents.where(F.col("text").rlike(r"\p{L}"))
        allowed_langs = [
            lang
            for lang in (self.languages if languages is None else languages)
            if lang != UNDETERMINED
        ]
        predictions_df = with_row_struct(documents, verdict=self.verdict(F.col("text")))
        is_accepted = F.col("verdict.lang_pred").isin(allowed_langs) & (
            F.col("verdict.score") >= min_score
        )
        return predictions_df.where(is_accepted).select("row.*")


def fit_language_identifier(
    labelled_df: DataFrame, *, max_languages: int = 200
) -> LanguageIdentifier:
    """Fit a language identifier on all (text, lang) rows that have a label and at least one letter.

    The model takes half a megabyte per language, regardless of corpus size. Raises ``ValueError`` for more
    than ``max_languages`` distinct labels, which bounds the data collected to the driver and sent to tasks.
    """
    training_df = labelled_df.select(
        F.make_valid_utf8("text").alias("text"), F.col("lang").cast("string")
    ).dropna()
    partial_counts_df = training_df.mapInArrow(
        _count_features, "lang string, feature int, times long"
    )
    counts_table = write_scratch_table(
        partial_counts_df.groupBy("lang", "feature").agg(F.sum("times").alias("times")),
        "letter_counts",
    )
    lang_totals_df = (
        counts_table.rows.groupBy("lang")
        .agg(F.sum("times").alias("times"))
        .orderBy(F.desc("times"), "lang")
    )
    languages = tuple(row.lang for row in lang_totals_df.take(max_languages + 1))
    if len(languages) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    collected = counts_table.rows.toArrow()
    counts_table.discard()
    counts = np.zeros(
        (NUM_FEATURES + NUM_SCRIPT_CODES, max(len(languages), 1)), np.float32
    )
    lang_idx = pc.index_in(
        collected["lang"], pa.array(languages, collected["lang"].type)
    )
    counts[np.asarray(collected["feature"]), np.asarray(lang_idx)] = collected["times"]
    return LanguageIdentifier.from_counts(
        languages, counts[:NUM_FEATURES], counts[NUM_FEATURES:]
    )
