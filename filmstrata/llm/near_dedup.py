"""Near-duplicate detection using LSH over HyperMinHash sketches, verified against the full shingle sets.

1. Documents with identical shingle sets collapse into one node. Nodes that share an LSH band are candidates.
2. Candidates are sorted to co-locate likely duplicates, then partitioned into blocks of bounded size.
   Each task links the candidates within a block, which resolves most buckets.
3. Shingles unique to a candidate give an upper bound (``reach``) on the size of any set it can match.
   This prunes most variants of a common text that are similar but fall below the threshold.
4. In each bucket that still spans several components, some nodes outside the largest component probe the other
   blocks and are then removed from the bucket. This repeats with a growing probe limit until all are resolved.

Any two nodes in a bucket are therefore compared, pruned by size or already connected, without enumerating all
pairs: the cost of a near-duplicate group is linear in its size, however large it is.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.graph.components import find_connected_components
from filmstrata.graph.network import relabel
from filmstrata.llm import hyperminhash
from filmstrata.llm.arrays import (
    to_binary_array,
    flatten_binary,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    split_text_batches,
)
from filmstrata.llm.frames import (
    with_row_struct,
    deduplicate_by_id,
    split_by_bloom_filter,
    write_scratch_table,
)
from filmstrata.llm.hyperminhash import BUCKETS, ShingleSets
from filmstrata.operators.joins import HotKeys, lookup_join
from filmstrata.operators.ranking import number_rows
from filmstrata.workspace import ScratchFolder, scratch_scope

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, content binary, registers binary, bands array<long>"
)
_BLOCK_NODES = 128
_BLOCK_SHINGLES = 1 << 18
_FIRST_VISITORS = 128
_PROBE_GROWTH_FACTOR = 16


@dataclass(frozen=True)
class _Matcher:
    """Executor-side logic for sketching texts and linking the nodes within a tile."""

    shingle_words: int
    similarity: Fraction
    band_width: int

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for documents in split_text_batches(batches):
            sets = ShingleSets.of(documents["text"], self.shingle_words)
            registers = sets.registers()
            row_offsets = np.arange(len(documents) + 1)
            bands = hyperminhash.band_keys(registers, self.band_width)
            yield pa.record_batch(
                {
                    "doc_id": documents["doc_id"],
                    "n_shingles": sets.sizes,
                    "content": [
                        hashlib.sha256(hashes).digest()
                        for hashes in np.split(sets.hashes, sets.offsets[1:-1])
                    ],
                    "registers": to_binary_array(
                        registers.ravel(), row_offsets * BUCKETS
                    ),
                    "bands": to_list_array(bands.ravel(), row_offsets * bands.shape[1]),
                }
            )

    def holders(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each batch slice's distinct shingles with the node containing them, or null if several nodes do."""
        for nodes in split_text_batches(batches):
            sets = ShingleSets.of(nodes["text"], self.shingle_words)
            shingles, first_indices, counts = np.unique(
                sets.hashes.view(np.int64), return_index=True, return_counts=True
            )
            node_ids = np.asarray(nodes["node"])[
                offsets_to_row_indices(sets.offsets)[first_indices]
            ]
            yield pa.record_batch(
                {"shingle": shingles, "node": pa.array(node_ids, mask=counts > 1)}
            )

    def _promising_pairs(self, nodes: pa.RecordBatch) -> np.ndarray:
        """Return a mask of probe-target pairs that share a band and pass the size and estimated Jaccard filters."""
        sizes = np.asarray(nodes["n_shingles"])
        labels = np.asarray(nodes["label"])
        bands = flatten_lists(nodes["bands"])[0].reshape(len(nodes), -1)
        registers = (
            flatten_binary(nodes["registers"])[0]
            .view(np.uint16)
            .reshape(len(nodes), -1)
        )
        probe_mask = np.outer(np.asarray(nodes["visits"]), np.asarray(nodes["hosts"]))
        size_mask = (
            sizes[:, None] * self.similarity.denominator
            >= sizes * self.similarity.numerator
        )
        pairs = (
            (probe_mask | probe_mask.T)
            & size_mask
            & size_mask.T
            & (labels[:, None] != labels)
            & (bands[:, None] == bands).any(axis=2)
        )
        pairs = np.triu(pairs)
        left, right = np.nonzero(pairs)
        estimates, used_buckets = hyperminhash.estimate_jaccard(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        pairs[left, right] = hyperminhash.may_reach_threshold(
            estimates, used_buckets, float(self.similarity)
        )
        return pairs

    def link(self, tile: pa.Table) -> pa.Table:
        """Return each node with the smallest label it is connected to by verified matches within the tile."""
        nodes = tile.combine_chunks().to_batches()[0]
        pairs = self._promising_pairs(nodes)
        merged_labels = np.array(nodes["label"])
        if pairs.any():
            sets = ShingleSets.of(nodes["text"], self.shingle_words)
            sizes = sets.sizes
            shingles = np.unique(sets.hashes, return_inverse=True)[1]
            node_by_shingle = np.full(len(shingles), -1, np.int32)
            for node in np.flatnonzero(pairs.any(axis=1)):
                candidates = np.flatnonzero(
                    pairs[node] & (merged_labels != merged_labels[node])
                )
                node_by_shingle[
                    shingles[sets.offsets[node] : sets.offsets[node + 1]]
                ] = node
                candidate_shingles = shingles[
                    concat_ranges(sets.offsets[candidates], sizes[candidates])
                ]
                intersection = row_sums(
                    node_by_shingle[candidate_shingles] == node,
                    lengths_to_offsets(sizes[candidates]),
                )
                union = sizes[node] + sizes[candidates] - intersection
                linked = candidates[
                    intersection * self.similarity.denominator
                    >= union * self.similarity.numerator
                ]
                linked_labels = merged_labels[np.append(linked, node)]
                merged_labels[np.isin(merged_labels, linked_labels)] = (
                    linked_labels.min()
                )
        return tile.select(["node", "block", "label"]).append_column(
            "merged", pa.array(merged_labels)
        )


def _link_tiles(tiles: DataFrame, matcher: _Matcher) -> DataFrame:
    schema = "node long, block long, label long, merged long"
    return tiles.groupBy("tile").applyInArrow(lambda tile: matcher.link(tile), schema)


def _assign_blocks(nodes: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Partition (node, n_shingles) into blocks ordered by ``order_col``. Longer texts get fewer nodes per block."""
    sizes = F.greatest(F.col("n_shingles"), F.lit(_BLOCK_SHINGLES // _BLOCK_NODES))
    capacity = F.greatest(
        F.floor(_BLOCK_SHINGLES / F.pow(2, F.ceil(F.log2(sizes)))), F.lit(1)
    )
    numbered = number_rows(
        nodes.withColumn("capacity", capacity),
        ["capacity", order_col, "node"],
        "place",
        first=0,
    )
    return numbered.select(
        "node", F.xxhash64("capacity", F.expr("place div capacity")).alias(output_col)
    )


def _compute_size_bounds(candidates: DataFrame, matcher: _Matcher) -> DataFrame:
    """Return (node, n_shingles, reach), where ``reach`` is the largest set size the node can match.

    At threshold ``t``, two sets sharing ``common`` shingles match only if ``common * (1 + t) >= t * (size_a + size_b)``.
    """
    shingle_nodes = candidates.select("node", "text").mapInArrow(
        matcher.holders, "shingle long, node long"
    )
    exclusive_shingles = shingle_nodes.groupBy("shingle").agg(
        F.when(F.count("*") == 1, F.max("node")).alias("node")
    )
    exclusive_counts = candidates.select("node", "n_shingles").join(
        exclusive_shingles.groupBy("node").count(), "node", "left"
    )
    numerator, denominator = matcher.similarity.as_integer_ratio()
    max_match_size = F.expr(
        f"(n_shingles - coalesce(count, 0)) * {numerator + denominator} div {numerator} - n_shingles"
    )
    return exclusive_counts.select("node", "n_shingles", max_match_size.alias("reach"))


def _select_unresolved_members(
    members: DataFrame, labels: DataFrame, hot: HotKeys, probe_limit: int
) -> DataFrame:
    """Return the members of buckets that span several components and blocks, filtered by their size bounds.

    Nodes outside a bucket's largest component become probes (``visits``) if there are at most ``probe_limit``.
    Otherwise about that many are sampled from the whole bucket, which connects most duplicates, and the remaining
    outside nodes are deferred (``waits``). Each node is sampled once, at the rate of its largest bucket, so the many
    smaller buckets within a large cluster are deferred too. Most are resolved without probes of their own.
    """
    labelled = members.select("bucket", "node").join(labels, "node")
    min_cols = ("block", "n_shingles")
    max_cols = ("block", "reach")
    component_stats = labelled.groupBy("bucket", "label").agg(
        F.count("*").alias("nodes"),
        *(F.min(name).alias(f"low_{name}") for name in min_cols),
        *(F.max(name).alias(f"high_{name}") for name in max_cols),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(F.struct("nodes", "label"))["label"].alias("largest"),
        ((F.count("*") > 1) & (F.min("low_block") < F.max("high_block"))).alias(
            "is_open"
        ),
        F.max("nodes").alias("insiders"),
        (F.sum("nodes") - F.max("nodes")).alias("outsiders"),
        F.min("low_n_shingles").alias("smallest"),
        F.max("high_reach").alias("furthest"),
    )
    joined = lookup_join(labelled, bucket_stats.where("is_open"), "bucket", skew=hot)
    within_bounds = joined.where("reach >= smallest AND n_shingles <= furthest")
    is_outside_largest = F.col("label") != F.col("largest")
    sample_score = F.xxhash64("node") / 2.0**64 + 0.5
    n_inside, n_outside = (
        F.max(name).over(Window.partitionBy("node"))
        for name in ("insiders", "outsiders")
    )
    is_probe = F.when(n_outside <= probe_limit, is_outside_largest).otherwise(
        sample_score * F.greatest(n_inside, n_outside) <= probe_limit
    )
    return within_bounds.select(
        *labelled.columns,
        is_probe.alias("visits"),
        (is_outside_largest & ~is_probe).alias("waits"),
    )


def _tiles(members: DataFrame, hot: HotKeys) -> DataFrame:
    """Return the nodes to compare, with one tile per probe batch (``party``) and target block that share a bucket."""
    probes = members.where("visits")
    probe_batches = _assign_blocks(
        probes.select("node", "block", "n_shingles").distinct(), "block", "party"
    )
    node_list = F.collect_list(F.struct("node", "n_shingles", "reach")).alias("nodes")
    group_summary = F.struct(
        node_list,
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("furthest"),
    )
    probe_groups = (
        probes.join(probe_batches, "node")
        .groupBy("bucket", "party")
        .agg(group_summary.alias("in_party"))
    )
    target_groups = members.groupBy("bucket", "block").agg(
        group_summary.alias("in_block")
    )

    def filter_by_size_bounds(side: Column, other: Column) -> Column:
        return F.filter(
            side.nodes,
            lambda node: (node.reach >= other.smallest)
            & (node.n_shingles <= other.furthest),
        )

    probe_side = F.col("in_party")
    target_side = F.col("in_block")
    sides = {
        "guests": filter_by_size_bounds(probe_side, target_side).node,
        "residents": filter_by_size_bounds(target_side, probe_side).node,
    }
    tiles = (
        lookup_join(target_groups, probe_groups, "bucket", skew=hot)
        .withColumns(sides)
        .where((F.size("guests") > 0) & (F.size("residents") > 0))
        .groupBy("party", "block")
        .agg(
            *(
                F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
                for name in sides
            )
        )
    )
    roles = F.transform(
        F.array_union("guests", "residents"),
        lambda node: F.struct(
            node.alias("node"),
            F.array_contains("guests", node).alias("visits"),
            F.array_contains("residents", node).alias("hosts"),
        ),
    )
    return tiles.select(
        F.concat_ws(" ", "party", "block").alias("tile"), F.inline(roles)
    )


def _link_nodes(nodes: DataFrame, texts: DataFrame, matcher: _Matcher) -> DataFrame:
    """Return (node, block, label) for the candidates among ``nodes``. Connected nodes share a label."""
    band_entries = nodes.select(F.explode("bands").alias("bucket"), "node")
    bucket_stats = band_entries.groupBy("bucket").agg(
        F.min("node").alias("first"), F.count("*").alias("nodes")
    )
    members = lookup_join(
        band_entries, bucket_stats.where("nodes > 1").drop("nodes"), "bucket"
    )
    members = write_scratch_table(members, "members").rows
    sizes = nodes.select("node", "n_shingles")
    node_blocks = _assign_blocks(
        members.groupBy("node").agg(F.min("first").alias("first")).join(sizes, "node"),
        "first",
        "block",
    )
    sketches, _ = split_by_bloom_filter(nodes.drop("content"), node_blocks, "node")
    texts, _ = split_by_bloom_filter(
        texts.withColumnRenamed("doc_id", "node"), node_blocks, "node"
    )
    candidates = write_scratch_table(
        node_blocks.join(sketches, "node").join(texts, "node"), "candidates"
    ).rows

    initial_tile_cols = {
        "tile": F.col("block"),
        "label": F.col("node"),
        "visits": F.lit(True),
        "hosts": F.lit(True),
    }
    linked = _link_tiles(candidates.withColumns(initial_tile_cols), matcher)
    labels = linked.select("node", "block", F.col("merged").alias("label")).join(
        _compute_size_bounds(candidates, matcher), "node"
    )
    labels = write_scratch_table(labels, "labels").rows
    hot_keys = HotKeys.find(members, "bucket")
    probe_limit = _FIRST_VISITORS
    while (
        unresolved := write_scratch_table(
            _select_unresolved_members(members, labels, hot_keys, probe_limit),
            "open_members",
        )
    ).count:
        labelled = candidates.join(labels.select("node", "label"), "node")
        linked = _link_tiles(
            _tiles(unresolved.rows, hot_keys).join(labelled, "node"), matcher
        )
        label_mapping = find_connected_components(
            linked.select(F.col("label").alias("a"), F.col("merged").alias("b"))
        )
        labels = write_scratch_table(
            relabel(labels, "label", label_mapping), "labels"
        ).rows
        if unresolved.rows.where("waits").isEmpty():
            break
        members = unresolved.rows.where("NOT visits")
        probe_limit = probe_limit * _PROBE_GROWTH_FACTOR
    return labels


def group_near_duplicates(
    documents: DataFrame,
    *,
    similarity: float = 0.8,
    shingle_words: int = 5,
    max_miss: float = 5e-6,
) -> DataFrame:
    """Group (doc_id, text) into near-duplicate components, returning (doc_id, n_shingles, component_id, kept).

    Two documents are linked if the Jaccard similarity of their word shingle sets, ignoring ASCII case, is greater
    than or equal to ``similarity``. Each component is identified by its smallest id, and that document is kept.
    There are no false positives. The LSH bands are sized so that the false negative probability is at most
    ``max_miss`` for a pair exactly at the threshold, and much lower above it.

    Texts are not truncated. Null and empty texts never match. Rows that share an id are deduplicated to one
    document with the lexicographically greatest text. Rows with a null id are kept, with a null component.
    Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "the similarity must be above 0 and at most 1, and a shingle needs a word"
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    matcher = _Matcher(
        shingle_words, threshold, hyperminhash.band_width(similarity, max_miss)
    )
    spark = documents.sparkSession
    doc_id = F.col("doc_id")
    output_path = ScratchFolder(spark, "near_copies").path
    with scratch_scope():
        texts = deduplicate_by_id(documents)
        null_id_texts = documents.where(doc_id.isNull()).select("text")
        sketches = texts.unionByName(
            null_id_texts, allowMissingColumns=True
        ).mapInArrow(matcher.sketch, _SKETCH_SCHEMA)
        sketches, can_link = write_scratch_table(
            sketches, "sketches"
        ).rows, doc_id.isNotNull() & (F.col("n_shingles") > 0)
        sketch_aggs = [
            F.first(name).alias(name) for name in ("n_shingles", "registers", "bands")
        ]
        nodes = write_scratch_table(
            sketches.where(can_link)
            .groupBy("content")
            .agg(F.min(doc_id).alias("node"), *sketch_aggs),
            "nodes",
        )
        labels = _link_nodes(nodes.rows, texts, matcher)

        roots = lookup_join(
            labels, labels.groupBy("label").agg(F.min("node").alias("root")), "label"
        )
        content_roots = nodes.rows.select("content", "node").join(
            roots.select("node", "root"), "node", "left"
        )
        component = F.when(can_link, F.coalesce("root", "node")).otherwise(doc_id)
        groups = lookup_join(
            sketches.select("doc_id", "n_shingles", "content"),
            content_roots,
            "content",
            "left",
        ).select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            doc_id.eqNullSafe(component).alias("kept"),
        )
        groups.write.mode("append").parquet(output_path)
    return spark.read.schema(groups.schema).parquet(output_path)


def drop_near_duplicates(
    documents: DataFrame, *, similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the rows of the documents that ``group_near_duplicates`` keeps, preserving all columns."""
    groups = group_near_duplicates(
        documents, similarity=similarity, shingle_words=shingle_words
    )
    duplicate_ids = groups.where("NOT kept").select("doc_id")
    possible_duplicates, non_duplicates = split_by_bloom_filter(
        with_row_struct(documents, doc_id=F.col("doc_id").cast("long")),
        duplicate_ids,
        "doc_id",
    )
    return non_duplicates.unionByName(
        lookup_join(possible_duplicates, duplicate_ids, "doc_id", "anti")
    ).select("row.*")
