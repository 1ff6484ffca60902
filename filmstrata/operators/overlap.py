"""Exact set similarity joins using prefix filtering (Chaudhuri et al. 2006; Xiao et al. 2008).

Sets are stored as (``set_id``, ``item``) rows and are never collected into arrays. Items are ordered
globally, rarest first. Two sets with enough overlap must share one of their rarer items, so the most
frequent items, which would pair nearly all sets, are excluded from candidate generation and only
checked during verification.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.functions.bits import bit_mask, has_bit
from filmstrata.operators.joins import (
    SALT_COLUMN,
    HotKeys,
    distinct_with_totals,
    fan_out_join,
    lookup_join,
)
from filmstrata.operators.ranking import add_group_row_numbers, top_per_group
from filmstrata.workspace import materialize

_MEMBER_COLUMNS = ["set_id", "item"]

# Up to this item frequency, pairing sets directly is cheaper than carrying the item through to verification.
_DIRECT_PAIRING_LIMIT = 16


def _count_item_frequencies(members: DataFrame) -> DataFrame:
    """Count the sets containing each item, keeping only items that appear in more than one set."""
    return (
        members.groupBy("item")
        .agg(F.count("*").alias("frequency"))
        .where(F.col("frequency") > 1)
    )


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in df.columns if name != "item"}
    )


def _add_set_summaries(
    entries: DataFrame, hot_keys: HotKeys, max_suffix_size: int
) -> DataFrame:
    """Add each set's ``size``, bitmap ``signature`` and suffix of frequent items (``held``) to its entries.

    Regular sets are summarised in a single shuffle. The few hot sets use map-side aggregation instead.
    """
    aggs = {"size": F.count("*"), "signature": F.bit_or(bit_mask(F.hash("item")))}
    is_hot = hot_keys.piece_count > 1
    frequency_order = [F.desc("frequency"), F.desc("item")]
    is_suffix_item = (F.col("rnk") <= max_suffix_size) & (
        F.col("frequency") > _DIRECT_PAIRING_LIMIT
    )
    suffix = F.collect_list(
        F.when(is_suffix_item, F.struct("frequency", "item", "value"))
    )

    rank_window = Window.partitionBy("set_id").orderBy(*frequency_order)
    set_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summarised = (
        entries.where(~is_hot)
        .withColumn("rnk", F.row_number().over(rank_window))
        .withColumns(
            {
                name: agg.over(set_window)
                for name, agg in (aggs | {"held": suffix}).items()
            }
        )
        .drop("rnk")
    )
    if hot_keys.pieces:
        hot_entries = entries.where(is_hot)
        totals = hot_entries.groupBy("set_id").agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        suffixes = (
            top_per_group(hot_entries, ["set_id"], frequency_order, max_suffix_size)
            .groupBy("set_id")
            .agg(suffix.alias("held"))
        )
        summarised = summarised.unionByName(
            hot_entries.join(F.broadcast(totals.join(suffixes, "set_id")), "set_id")
        )
    return summarised.withColumn("held", F.sort_array("held"))


def find_overlapping_sets(
    members: DataFrame, item_values: DataFrame, min_overlap: int
) -> DataFrame:
    """Find pairs of sets that share at least ``min_overlap`` items, which must be two or more.

    ``item_values`` maps items to a ``value``. The result has ``set_id_a`` < ``set_id_b``, the number of
    ``shared`` items, and the ``lowest`` and ``highest`` of their values.
    """
    if min_overlap < 2:
        raise ValueError(
            "one shared item would pair all sets that hold it; ask for at least two"
        )
    members = members.select(*_MEMBER_COLUMNS).dropna()
    shared_members = distinct_with_totals(
        members, "item", frequency=F.count("*")
    ).where(F.col("frequency") > 1)
    entries = materialize(
        lookup_join(shared_members, item_values, "item", "left", skew=members),
        "entries",
    )

    # Each set's prefix excludes up to ``min_overlap - 1`` of its most frequent items, which form its suffix.
    hot_keys = HotKeys.find(entries, "set_id")
    size = F.col("size")
    prefixes = (
        _add_set_summaries(entries, hot_keys, min_overlap - 1)
        .where(size >= min_overlap)
        .where(~F.array_contains("held.item", F.col("item")))
        .select(
            *_MEMBER_COLUMNS,
            "value",
            "held",
            "signature",
            (size - F.bit_count("signature")).alias("collisions"),
        )
    )
    # Both sides of the self-join read the same rows and columns, so they share one shuffle.
    prefixes = materialize(prefixes, "prefixes").dropna(subset="item")

    # Shared items missed by the prefix join are all in whichever suffix starts earlier in the global order.
    use_suffix_a = (F.array_size("held_b") == 0) | (
        F.get("held_a", 0) <= F.get("held_b", 0)
    )

    def select_side(if_a: str, if_b: str) -> Column:
        return F.when(use_suffix_a, F.col(if_a)).otherwise(F.col(if_b))

    def matches_signature(entry: Column) -> Column:
        return has_bit(select_side("signature_b", "signature_a"), F.hash(entry["item"]))

    # Each shared item either sets its own bit in both signatures or collides with another shared item.
    common_bits = F.bit_count(F.col("signature_a").bitwiseAND(F.col("signature_b")))
    pair_columns = ["set_id_a", "set_id_b"]
    has_min_overlap = F.col("shared") >= min_overlap
    prefix_matches = (
        fan_out_join(
            _add_column_suffix(prefixes, "a"), _add_column_suffix(prefixes, "b"), "item"
        )
        .where(F.col("set_id_a") < F.col("set_id_b"))
        .where(common_bits + F.least("collisions_a", "collisions_b") >= min_overlap)
        .select(
            *pair_columns,
            select_side("value_a", "value_b").alias("value"),
            use_suffix_a.alias("ask_b"),
            F.filter(select_side("held_a", "held_b"), matches_signature).alias("open"),
        )
    )
    candidates = materialize(
        hot_keys.renamed("set_id_a")
        .gather(prefix_matches, "set_id_b")
        .groupBy(*pair_columns, SALT_COLUMN, "ask_b", "open")
        .agg(
            F.count("*").alias("shared"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
        .where(F.col("shared") + F.array_size("open") >= min_overlap),
        "candidates",
    )
    probe_set_id = F.when(F.col("ask_b"), F.col("set_id_b")).otherwise(
        F.col("set_id_a")
    )
    unverified_items = candidates.select(
        *pair_columns, probe_set_id.alias("set_id"), F.inline("open")
    )
    frequent_members = entries.where(F.col("frequency") > _DIRECT_PAIRING_LIMIT).select(
        *_MEMBER_COLUMNS
    )
    verified_items = lookup_join(
        unverified_items, frequent_members, _MEMBER_COLUMNS, "semi"
    )
    needs_verification = F.array_size("open") > 0
    output_columns = [*pair_columns, "shared", "lowest", "highest"]
    verified_pairs = (
        candidates.where(needs_verification)
        .select(*output_columns)
        .union(verified_items.select(*pair_columns, F.lit(1), "value", "value"))
        .groupBy(*pair_columns)
        .agg(
            F.sum("shared").alias("shared"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )
    return (
        candidates.where(~needs_verification)
        .select(*output_columns)
        .union(verified_pairs.where(has_min_overlap))
    )


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets of at least ``min_size`` items whose Jaccard similarity is at least ``threshold``.

    The result has ``set_id_a`` < ``set_id_b``, the number of ``shared`` items and the ``similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    numerator, denominator = threshold.as_integer_ratio()

    def meets_threshold(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return overlap * (numerator + denominator) >= (size_a + size_b) * numerator

    members = materialize(
        members.select(*_MEMBER_COLUMNS).dropna().distinct(), "members"
    )
    sizes = (
        members.groupBy("set_id")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") >= min_size)
    )
    entries = lookup_join(
        lookup_join(members, sizes, "set_id"),
        _count_item_frequencies(members),
        "item",
        skew=members,
    )
    # ``rest`` counts this item and the set's more frequent ones: an upper bound on a pair's overlap if
    # this is its rarest shared item.
    entries = add_group_row_numbers(
        entries.withColumn("rarity", -F.col("frequency")),
        ["set_id"],
        ["rarity", "item"],
        "rest",
    )
    size, max_overlap = F.col("size"), F.col("rest")
    prefixes = materialize(
        entries.where(max_overlap * denominator >= size * numerator).select(
            *_MEMBER_COLUMNS, size, max_overlap
        ),
        "prefixes",
    )

    # Side a is the smaller set of a pair, so it needs at least the overlap required with a set of its own size.
    size_a, size_b = F.col("size_a"), F.col("size_b")
    pair_columns = ["set_id_a", "set_id_b", "size_a", "size_b"]
    candidates = materialize(
        fan_out_join(
            _add_column_suffix(prefixes, "b"),
            _add_column_suffix(
                prefixes.where(meets_threshold(max_overlap, size, size)), "a"
            ),
            "item",
        )
        .where(
            (size_a < size_b)
            | ((size_a == size_b) & (F.col("set_id_a") < F.col("set_id_b")))
        )
        .where(meets_threshold(F.least("rest_a", "rest_b"), size_a, size_b))
        .select(*pair_columns)
        .distinct(),
        "candidates",
    )
    smaller_set_items = fan_out_join(
        candidates, _add_column_suffix(members, "a"), "set_id_a"
    )
    shared = F.col("shared")
    return (
        lookup_join(
            smaller_set_items,
            _add_column_suffix(members, "b"),
            ["set_id_b", "item"],
            "semi",
        )
        .groupBy(*pair_columns)
        .agg(F.count("*").alias("shared"))
        .where(meets_threshold(shared, size_a, size_b))
        .select(
            F.least("set_id_a", "set_id_b").alias("set_id_a"),
            F.greatest("set_id_a", "set_id_b").alias("set_id_b"),
            shared,
            (shared / (size_a + size_b - shared)).alias("similarity"),
        )
    )
