"""Remove substrings that already occur earlier in the corpus.

1. Recompression assigns each word window an anchor shared by all its duplicates. Consecutive windows
   with the same anchor form a span, so only about one row per seven words is shuffled.
2. If all spans for an anchor are identical, the first is kept and the rest are duplicates.
3. Otherwise, their windows are compared individually using 128-bit fingerprints.

Only first occurrences are tracked; every other window is a duplicate. Tasks deduplicate locally before
each shuffle, so even a passage shared by a third of all documents costs only one row per batch.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    flatten_lists,
    batch_by_size,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    split_text_batches,
)
from filmstrata.llm.frames import deduplicate_by_id, write_scratch_table
from filmstrata.llm.recompression import window_anchors
from filmstrata.llm.words import Fingerprints, Words

_SPAN_SCHEMA = "anchor long, content long, doc_id long, place long"
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
_CONFLICT_MARKER = 0
_SPANS_PER_BATCH = 1 << 19


def _get_window_starts(words: Words, window: int) -> np.ndarray:
    return concat_ranges(words.offsets[:-1], np.maximum(words.counts - window + 1, 0))


def _decode_window_positions(
    encoded_spans: pa.Array, words: Words, window: int
) -> np.ndarray:
    """Expand each document's spans into window starts. A span is encoded as ``start * window + extra_windows``."""
    encoded_spans, offsets = flatten_lists(encoded_spans)
    return concat_ranges(
        words.offsets[offsets_to_row_indices(offsets)] + encoded_spans // window,
        encoded_spans % window + 1,
    )


def _build_anchored_spans(documents: pa.RecordBatch, window: int) -> np.ndarray:
    words = Words.of(documents["text"])
    hashes = words.hashes()
    window_starts = _get_window_starts(words, window)
    anchors, occurrences = window_anchors(hashes, window)
    word_to_doc = offsets_to_row_indices(words.offsets)
    run_bounds = run_offsets(occurrences[window_starts], word_to_doc[window_starts])
    span_starts = window_starts[run_bounds[:-1]]
    extra_windows = np.diff(run_bounds) - 1
    content_hashes = Fingerprints(hashes).between(
        span_starts, span_starts + extra_windows + window
    )
    encoded_spans = (
        span_starts - words.offsets[word_to_doc[span_starts]]
    ) * window + extra_windows
    doc_ids = np.asarray(documents["doc_id"])[word_to_doc[span_starts]]
    return np.stack(
        [
            anchors[span_starts].view(np.int64),
            content_hashes.view(np.int64),
            doc_ids,
            encoded_spans,
        ]
    )


def _keep_first_occurrences(records: np.ndarray) -> np.ndarray:
    """Return the earliest record per key pair, sorted by key. Each array column is (key1, key2, doc_id, place)."""
    records = records.take(np.lexsort(records[::-1]), axis=1)
    return records.take(run_offsets(records[0], records[1])[:-1], axis=1)


def _emit_distinct_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct spans of each batch.

    Distinct spans that share an anchor are marked as conflicts. The first keeps the anchor to propagate the
    conflict; the rest are rekeyed by content hash to spread them across partitions.
    """
    span_chunks = (
        _build_anchored_spans(documents, window)
        for documents in split_text_batches(batches)
    )
    for batch in batch_by_size(
        span_chunks, lambda chunk: chunk.shape[1], _SPANS_PER_BATCH
    ):
        anchor, content_hash, doc_id, encoded_span = _keep_first_occurrences(
            np.hstack(batch)
        )
        group_sizes = np.diff(run_offsets(anchor))
        anchor = np.where(concat_ranges(0, group_sizes) == 0, anchor, content_hash)
        content_hash = np.where(
            np.repeat(group_sizes, group_sizes) == 1, content_hash, _CONFLICT_MARKER
        )
        yield pa.record_batch(
            {
                "anchor": anchor,
                "content": content_hash,
                "doc_id": doc_id,
                "place": encoded_span,
            }
        )


def _fingerprint_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for documents in split_text_batches(batches):
        words = Words.of(documents["text"])
        hashes, starts = words.hashes(), _decode_window_positions(
            documents["doubtful"], words, window
        )
        hashers = Fingerprints(hashes), Fingerprints(
            mix64(hashes), pow(GOLDEN_GAMMA, 3, 1 << 64)
        )
        fingerprints = [
            hasher.between(starts, starts + window).view(np.int64) for hasher in hashers
        ]
        doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
        records = np.stack(
            [
                *fingerprints,
                np.asarray(documents["doc_id"])[doc_indices],
                (starts - words.offsets[doc_indices]) * window,
            ]
        )
        yield pa.record_batch(
            [*_keep_first_occurrences(records)], ["high", "low", "doc_id", "place"]
        )


def _remove_word_ranges(
    words: Words, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Remove the word ranges ``starts:ends`` and their trailing whitespace from the texts."""
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_ranges = np.column_stack(
        [
            words.starts[starts],
            np.minimum(
                next_word_starts, words.bounds[1:][offsets_to_row_indices(offsets)]
            ),
        ]
    )
    lengths = np.diff(byte_ranges.ravel(), prepend=0, append=len(words.data))
    retained_bytes = words.data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    return to_binary_array(
        retained_bytes, words.bounds - lengths_to_offsets(lengths[1::2])[offsets]
    ).view(pa.string())


def _remove_duplicate_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for documents in split_text_batches(batches):
        words = Words.of(documents["text"])
        word_to_doc = offsets_to_row_indices(words.offsets)
        is_duplicate = np.zeros(len(word_to_doc), bool)
        is_duplicate[_get_window_starts(words, window)] = True
        is_duplicate[_decode_window_positions(documents["settled"], words, window)] = (
            False
        )
        is_duplicate[_decode_window_positions(documents["verified"], words, window)] = (
            False
        )
        is_duplicate &= np.asarray(documents["doc_id"].is_valid())[word_to_doc]
        prefix_sums = np.cumsum(np.append(np.zeros(window, bool), is_duplicate))
        is_removed = prefix_sums[window:] > prefix_sums[:-window]

        run_bounds = run_offsets(is_removed, word_to_doc)
        removed_runs = np.flatnonzero(is_removed[run_bounds[:-1]])
        starts = run_bounds[removed_runs]
        ends = run_bounds[removed_runs + 1]
        offsets = np.searchsorted(starts, words.offsets)
        doc_starts = words.offsets[word_to_doc[starts]]
        removed_ranges = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": documents["doc_id"],
                "text": _remove_word_ranges(words, starts, ends, offsets),
                "n_words": words.counts,
                "n_removed": row_sums(ends - starts, offsets),
                "removed": to_list_array(removed_ranges, offsets),
            }
        )


def remove_duplicate_substrings(documents: DataFrame, *, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in its document or in one with a lower ID.

    Returns one row per document with ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the
    ``removed`` word ranges. Duplicates are detected in the original input, without normalizing words.

    Null text is treated as empty, texts shorter than the window are unchanged, and long texts are not
    truncated. Rows with the same ID are deduplicated by keeping the maximum text value. Rows with a null ID
    are excluded from matching and returned intact. Other columns are ignored; empty input yields empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    unique_docs = deduplicate_by_id(documents)
    # A span's shuffle key depends on its batch, so batching must be deterministic across task retries.
    spans = unique_docs.sortWithinPartitions("doc_id").mapInArrow(
        partial(_emit_distinct_spans, window=window), _SPAN_SCHEMA
    )
    anchor_window = Window.partitionBy("anchor")
    content_hash = F.col("content")
    encoded_span = F.col("place")
    has_conflict = (
        F.min(content_hash).over(anchor_window)
        != F.max(content_hash).over(anchor_window)
    ) | (content_hash == _CONFLICT_MARKER)
    is_first = F.col("doc_id") == F.min("doc_id").over(anchor_window)
    candidate_spans = (
        spans.select(
            "doc_id", "place", has_conflict.alias("differ"), is_first.alias("is_first")
        )
        .where("differ OR is_first")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(~F.col("differ"), encoded_span)).alias("settled"),
            F.collect_list(F.when(F.col("differ"), encoded_span)).alias("doubtful"),
        )
    )
    candidate_spans = write_scratch_table(candidate_spans, "first_stretches").rows

    # Both joins reuse the same shuffle of the documents.
    verified_windows = (
        unique_docs.join(
            candidate_spans.where(F.size("doubtful") > 0).drop("settled"), "doc_id"
        )
        .mapInArrow(
            partial(_fingerprint_windows, window=window),
            "high long, low long, doc_id long, place long",
        )
        .groupBy("high", "low")
        .agg(
            F.min("doc_id").alias("doc_id"), F.min_by("place", "doc_id").alias("place")
        )
        .groupBy("doc_id")
        .agg(F.collect_list("place").alias("verified"))
    )
    annotated_docs = unique_docs.join(
        candidate_spans.drop("doubtful"), "doc_id", "left"
    ).join(verified_windows, "doc_id", "left")
    null_id_docs = documents.where(F.col("doc_id").isNull()).select("text")
    return annotated_docs.unionByName(
        null_id_docs, allowMissingColumns=True
    ).mapInArrow(partial(_remove_duplicate_windows, window=window), _RESULT_SCHEMA)
