"""Mix sources to target weights: full epochs first, then a weighted sample (Efraimidis and Spirakis 2006).

Each document gets an exponentially distributed key, divided by its quality. Sorting a source by that key gives
a weighted sample without replacement, and a cumulative sum of sizes finds the cutoff where the sample fills the
target remaining after the full epochs. The plan therefore has one row per source, and applying it needs no sort.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.frames import (
    WORD_PATTERN,
    with_row_struct,
    coalesce_text,
    write_scratch_table,
)
from filmstrata.operators.joins import lookup_join
from filmstrata.operators.ranking import SortedGroups, number_rows

Weights = Mapping[str | None, float] | Sequence[float]

_SYMBOL_PATTERN = r"[!#$%&*+<=>@^_|~]+"
_MIN_QUALITY = 1e-9
_UNIFORM_BITS = 52
_NAMED, _UNNAMED = "+", "-"


def word_count(text: Column | str) -> Column:
    return F.regexp_count(coalesce_text(text), F.lit(WORD_PATTERN)).cast("long")


def prose_quality(text: Column | str) -> Column:
    """Score text quality: 1 for plain prose, tending to 0 with more symbol runs (``|``, ``$$$``) per 100 bytes."""
    text = coalesce_text(text)
    return 1 / (
        1
        + 100.0
        * F.regexp_count(text, F.lit(_SYMBOL_PATTERN))
        / F.greatest(F.octet_length(text), F.lit(1))
    )


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key that sorts by code point, with the null source last."""
    return F.coalesce(F.concat(F.lit(_NAMED), "source"), F.lit(_UNNAMED))


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = [_UNNAMED if name is None else _NAMED + name for name in weights]
        weight_map = F.map_from_arrays(
            F.lit(source_keys), F.lit([*map(float, weights.values())])
        )
        return sources_df.withColumn(
            "weight", F.coalesce(weight_map[F.col("origin")], F.lit(0.0))
        )
    weight_idx = (F.col("place") % len(weights)).cast("int")
    numbered_df = number_rows(sources_df, ["origin"], "place", first=0)
    return numbered_df.withColumn(
        "weight", F.get(F.lit([*map(float, weights)]), weight_idx)
    ).drop("place")


def _with_targets(
    sources_df: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the size budget by weight, redistributing any excess until no source exceeds its cap."""
    weight = F.col("weight")
    size = F.col("source_size")
    cap = size * float(max_epochs)
    scale = 0.0
    prev_num_capped = None
    while True:
        is_capped = cap <= weight * scale
        num_capped, remaining_budget, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum(size) * total_share - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources_df.withColumn("target", F.least(cap, weight * scale))
        scale = max(scale, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped


def _compute_cutoff_keys(
    sampling_keys_df: DataFrame, sources_df: DataFrame
) -> DataFrame:
    """Compute each source's cutoff key. A document is sampled if at least half of it fits the remaining budget."""
    sizes_df = sampling_keys_df.groupBy("origin", "key").agg(
        F.sum("size").alias("size")
    )
    cumulative_df = (
        SortedGroups.of(sizes_df, ["origin"], ["key"])
        .with_columns(running={"so_far": F.col("size")})
        .rows
    )
    budgets_df = sources_df.where("remainder > 0").select("origin", "remainder")
    within_budget_df = lookup_join(
        cumulative_df, budgets_df, "origin", skew=sampling_keys_df
    ).where("so_far - size / 2 <= remainder")
    return within_budget_df.groupBy("origin").agg(F.max("key").alias("last_key"))


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a source mix; see ``plan_mix``."""

    _rows: DataFrame
    _draws: DataFrame
    _sources: DataFrame

    def _with_copies(self, df: DataFrame) -> DataFrame:
        sampled = F.when(F.col("key") <= F.col("last_key"), 1).otherwise(0)
        joined_df = lookup_join(df, self._sources, "origin", skew=self._draws)
        return joined_df.withColumn("copies", F.col("epochs") + sampled)

    def decisions(self) -> DataFrame:
        """Return each row's ``size``, its source's size and ``target``, and its ``copies`` with their total size."""
        return self._with_copies(self._draws).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).alias("taken"),
            "copies",
            F.when(F.col("origin") != _UNNAMED, F.substr("origin", F.lit(2))).alias(
                "source"
            ),
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, with all its columns, repeated ``copies`` times."""
        repeats = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
        return self._with_copies(self._rows).select("row", repeats).select("row.*")


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_epochs: float = 4.0,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of (doc_id, text, source) rows whose total size is ``total_share`` times the corpus size.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence cycled over
    the sources in code point order, null last. No source is repeated more than ``max_epochs`` times. ``size``
    defaults to the word count and ``quality`` to ``prose_quality``. Each source ends within half a document of
    its target. The result is deterministic for a given ``seed``, regardless of row order or partitioning.

    A null source is treated like any other. Null and empty texts have size 0, long texts are never truncated,
    and ids may be null. Documents with null or non-positive quality are sampled last. Rows with the same id,
    text and quality share a sampling key and are included or excluded together. Other columns pass through,
    and empty input gives empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total_share, max_epochs) < 0:
        raise ValueError(
            "a mix needs weights, and neither they nor its limits may be negative"
        )
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    quality = (
        prose_quality("text")
        if quality is None
        else F.nanvl(quality.cast("double"), F.lit(0.0))
    )
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _UNIFORM_BITS
    )
    sampling_key = -F.ln((random_bits + 0.5) / (1 << _UNIFORM_BITS)) / F.greatest(
        quality, F.lit(_MIN_QUALITY)
    )

    keyed_df = with_row_struct(
        documents,
        doc_id=F.col("doc_id"),
        origin=_source_key(),
        size=size,
        key=sampling_key,
    )
    sampling_keys_df = write_scratch_table(keyed_df.drop("row"), "draws").rows
    sizes_df = sampling_keys_df.groupBy("origin").agg(
        F.sum("size").alias("source_size")
    )
    sources_df = (
        _with_targets(
            write_scratch_table(_with_weights(sizes_df, weights), "sources").rows,
            total_share,
            max_epochs,
        )
        .withColumn(
            "epochs",
            F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
        )
        .withColumn(
            "remainder", F.col("target") - F.col("epochs") * F.col("source_size")
        )
    )
    plan_df = write_scratch_table(
        sources_df.join(
            _compute_cutoff_keys(sampling_keys_df, sources_df), "origin", "left"
        ),
        "mix_plan",
    ).rows
    return MixPlan(keyed_df, sampling_keys_df, plan_df)
