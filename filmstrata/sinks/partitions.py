"""Rewrite individual partitions of a stored table, leaving all other files untouched."""

import operator
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from filmstrata import filesystem
from filmstrata.operators.joins import lookup_join
from filmstrata.operators.sizing import fits_broadcast, fits_one_task
from filmstrata.sinks.tables import Layer, cluster_by_columns, quoted
from filmstrata.sinks.task_sizes import smaller_tasks
from filmstrata.workspace import ScratchFolder, materialize

Partition = tuple
_STAGING = "_staging"
_SPARK_STAGING = ".spark-staging-"
_LAST_REWRITE = "_rewrite.json"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_MAX_UNCOMPACTED = 7


def build_partition_filter(
    columns: Sequence[str], partitions: Collection[Partition]
) -> Column:
    """Build a null-safe predicate that Spark can use for partition pruning. It never evaluates to null."""
    column, *remaining = columns
    if not remaining:
        values = {value for (value,) in partitions}
        matches_value = F.col(column).isNotNull() & F.col(column).isin(
            sorted(values - {None})
        )
        return (
            (matches_value | F.col(column).isNull())
            if None in values
            else matches_value
        )
    children = defaultdict(list)
    for value, *rest in partitions:
        children[value].append(tuple(rest))
    filters = (
        F.col(column).eqNullSafe(value) & build_partition_filter(remaining, rest)
        for value, rest in children.items()
    )
    return reduce(operator.or_, filters, F.lit(False))


class PartitionedTable:
    """A partitioned table in a layer. Must be opened only by the table's single writer.

    Parquet directories are not transactional. ``overwrite`` writes its rows once and commits one partition at
    a time, which suits merges because they are idempotent. ``replace`` is for changes that must be applied
    exactly once: it first stages the new rows and records a write-ahead marker. Opening the table
    completes an interrupted write of either kind, provided its data was fully written.
    """

    def __init__(self, layer: Layer, name: str):
        descriptor = layer.descriptor(name)
        if descriptor is None or not descriptor.partition_by:
            raise ValueError(
                f"{layer.sql_name(name)} is not a stored, partitioned table"
            )
        self.layer, self.name = layer, name
        self.partition_by = descriptor.partition_by
        self.schema = descriptor.schema
        self._folder = layer.path(name, descriptor.copy)
        self._marker = filesystem.join(self._folder, _LAST_REWRITE)
        self._last = filesystem.read_marker(layer.spark, self._marker) or {}
        layer.read(name)
        if "staged_in" in self._last:
            self._publish()
        elif "writing" in self._last:
            self._resume_switch()

    @classmethod
    def open_or_create(
        cls,
        layer: Layer,
        name: str,
        template_df: DataFrame,
        partition_by: Sequence[str],
    ) -> "PartitionedTable":
        """Open the table, first creating it empty with the schema of ``template_df`` if it does not exist."""
        if not layer.has(name):
            layer.create(name, template_df.schema, partition_by)
        return cls(layer, name)

    def rows(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        df = self.layer.read(self.name)
        return (
            df
            if partitions is None
            else df.where(build_partition_filter(self.partition_by, partitions))
        )

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partitions of ``rows``. Collects only one small tuple per partition to the driver."""
        return {
            tuple(row) for row in rows.select(*self.partition_by).distinct().collect()
        }

    def has_applied(self, batch_id: int) -> bool:
        return self._last.get("batch_id") == batch_id

    def put(self, rows: DataFrame) -> set[Partition]:
        """Write ``rows`` using dynamic partition overwrite and return the partitions written."""
        observation = Observation()
        writer = (
            self._watching(rows, observation)
            .write.partitionBy(*self.partition_by)
            .mode("overwrite")
        )
        writer = writer.option(
            "mapreduce.output.basename", self._last.get("writing", "part")
        )
        with smaller_tasks(rows.sparkSession):
            writer.options(
                partitionOverwriteMode="dynamic", compression="snappy"
            ).parquet(self._folder)
        partitions = {tuple(row) for row in observation.get["partitions"] or ()}
        if partitions:
            self._alter("ADD IF NOT EXISTS", partitions)
        self.layer.refresh(self.name)
        return partitions

    def overwrite(self, partitions: Collection[Partition], rows: DataFrame) -> None:
        """Overwrite ``partitions`` with ``rows``, which may be derived from them, and drop any left empty."""
        self._overwrite(
            partitions, cluster_by_columns(rows, self.partition_by), uncompacted=0
        )

    def replace_keys(
        self, partitions: Collection[Partition], keys: DataFrame, rows: DataFrame
    ) -> None:
        """Replace rows matching the distinct ``keys`` in ``partitions``; the new ``rows`` must be in those partitions.

        If the keys can be broadcast, unchanged rows of large partitions are copied without a shuffle and new
        rows go to separate files. After ``_MAX_UNCOMPACTED`` such rewrites, a full shuffle compacts the files.
        """
        existing = self.rows(partitions)
        unchanged = lookup_join(existing, keys, keys.columns, "anti")
        uncompacted = self._last.get("uncompacted", 0) + 1
        if (
            fits_broadcast(keys)
            and not fits_one_task(existing)
            and uncompacted <= _MAX_UNCOMPACTED
        ):
            self._overwrite(
                partitions,
                unchanged.unionByName(cluster_by_columns(rows, self.partition_by)),
                uncompacted,
            )
        else:
            self.overwrite(partitions, unchanged.unionByName(rows))

    def replace(
        self,
        partitions: Collection[Partition],
        rows: DataFrame,
        batch_id: int | None = None,
    ) -> None:
        """Like ``overwrite``, but after crash recovery either all partitions have changed or none have.

        Any other partition present in ``rows`` is replaced too. Streaming callers pass their ``batch_id``
        and check ``has_applied`` before reprocessing a batch.
        """
        staging = ScratchFolder(
            self.layer.spark, self.name, keep_in=self.layer.path(_STAGING)
        )
        observation = Observation()
        try:
            self._watching(rows, observation).write.mode("append").parquet(staging.path)
        except Exception:
            staging.discard()
            raise
        empty_partitions = list(
            set(partitions)
            - {tuple(row) for row in observation.get["partitions"] or ()}
        )
        self._record(
            {
                "batch_id": batch_id,
                "staged_in": staging.path,
                "emptied": empty_partitions,
            }
        )
        self._publish()
        staging.discard()

    def revise(
        self,
        old_df: DataFrame,
        new_df: DataFrame,
        key_columns: Sequence[str],
        batch_id: int,
    ) -> None:
        """Replace the existing rows ``old_df`` with ``new_df``, rewriting only the partitions where they differ."""
        signed_rows = old_df.withColumn("_sign", F.lit(-1)).unionByName(
            new_df.withColumn("_sign", F.lit(1))
        )
        net_counts = signed_rows.groupBy(*self.schema.names).agg(
            F.sum("_sign").alias("_sign")
        )
        differences = materialize(net_counts.where("_sign != 0"), "differences")
        if partitions := self.partitions_of(differences):
            unchanged = self.rows(partitions).join(
                differences.select(*key_columns), list(key_columns), "anti"
            )
            self.replace(
                partitions,
                unchanged.unionByName(differences.where("_sign > 0").drop("_sign")),
                batch_id,
            )

    def _overwrite(
        self, partitions: Collection[Partition], rows: DataFrame, uncompacted: int
    ) -> None:
        """Overwrite ``partitions`` and record ``uncompacted``, the number of rewrites since the last compaction."""
        self._record({"writing": f"part-{uuid.uuid4().hex[:8]}"})
        if empty_partitions := set(partitions) - self.put(rows):
            self._remove(empty_partitions)
        self._record({"uncompacted": uncompacted})

    def _resume_switch(self) -> None:
        """Recover an interrupted dynamic partition overwrite.

        Spark deletes a partition before moving its new files in. A crash in between leaves those files in
        Spark's staging directory.
        """
        spark = self.layer.spark
        for name in filesystem.list_child_names(spark, self._folder):
            staging = filesystem.join(self._folder, name)
            if name.startswith(_SPARK_STAGING) and not filesystem.exists(
                spark, filesystem.join(staging, "_temporary")
            ):
                self.put(
                    spark.read.schema(self.schema).parquet(
                        staging, pathGlobFilter=f"{self._last['writing']}-*"
                    )
                )
        spark.catalog.recoverPartitions(self.layer.sql_name(self.name))
        self._record({})

    def _publish(self) -> None:
        rewrite_state = dict(self._last)
        staged = self.layer.spark.read.schema(self.schema).parquet(
            rewrite_state.pop("staged_in")
        )
        self.put(cluster_by_columns(staged, self.partition_by))
        if empty_partitions := rewrite_state.pop("emptied"):
            self._remove(empty_partitions)
        self._record(rewrite_state)

    def _remove(self, partitions: Collection[Sequence]) -> None:
        """Delete the partitions' directories by overwriting them with no rows, then drop them from the catalog.

        ``INSERT OVERWRITE`` cannot target a null numeric partition value, and it recreates the directory of a
        fully specified partition. It therefore runs against a helper table at the same location, with string
        partition columns and one extra partition level.
        """
        spark = self.layer.spark
        helper_table = self.layer.sql_name(f"{self.name}__folders")
        partition_ddl = ", ".join(
            f"{quoted(column)} string" for column in self.partition_by
        )
        spark.sql(f"DROP TABLE IF EXISTS {helper_table}")
        spark.sql(
            f"CREATE TABLE {helper_table} (_unused int) USING parquet OPTIONS (partitionOverwriteMode 'static') "
            f"PARTITIONED BY ({partition_ddl}, _deeper int) LOCATION ?",
            [self._folder],
        )
        for prefix in self._branches(partitions):
            (spec,), params = self._specs(
                [[_NULL_FOLDER if value is None else value for value in prefix]]
            )
            dynamic_columns = [
                *map(quoted, self.partition_by[len(prefix) :]),
                "_deeper",
            ]
            empty_query = f"SELECT NULL{', NULL' * len(dynamic_columns)} WHERE false"
            spark.sql(
                f"INSERT OVERWRITE {helper_table} PARTITION ({spec}, {', '.join(dynamic_columns)}) {empty_query}",
                params,
            )
        spark.sql(f"DROP TABLE {helper_table}")
        self._alter("DROP IF EXISTS", partitions, separator=", ")

    def _branches(self, partitions: Collection[Sequence]) -> Iterator[Sequence]:
        """Yield ``partitions``, collapsing siblings that cover a whole top-level partition into their shared prefix."""
        by_first_value = defaultdict(list)
        for partition in partitions:
            by_first_value[partition[0]].append(partition)
        for value, group in by_first_value.items():
            sibling_filter = F.col(self.partition_by[0]).eqNullSafe(
                value
            ) & ~build_partition_filter(self.partition_by, group)
            yield from (
                [[value]]
                if len(group) > 1 and self.rows().where(sibling_filter).isEmpty()
                else group
            )

    def _alter(
        self, action: str, partitions: Collection[Partition], separator: str = " "
    ) -> None:
        specs, params = self._specs(partitions)
        clauses = separator.join(f"PARTITION ({spec})" for spec in specs)
        self.layer.spark.sql(
            f"ALTER TABLE {self.layer.sql_name(self.name)} {action} {clauses}", params
        )

    def _watching(self, rows: DataFrame, observation: Observation) -> DataFrame:
        rows = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        return rows.observe(
            observation, F.collect_set(F.struct(*self.partition_by)).alias("partitions")
        )

    def _record(self, rewrite_state: dict) -> None:
        filesystem.write_marker(self.layer.spark, self._marker, rewrite_state)
        self._last = rewrite_state

    def _specs(self, partitions: Collection[Sequence]) -> tuple[list[str], dict]:
        """Return a SQL spec of ``column = :parameter`` pairs for each partition, and the parameter values to bind."""
        specs, params = [], {}
        for partition_index, partition in enumerate(partitions):
            names = [
                f"value_{partition_index}_{column_index}"
                for column_index in range(len(partition))
            ]
            params.update(zip(names, partition))
            specs.append(
                ", ".join(
                    f"{quoted(column)} = :{name}"
                    for column, name in zip(self.partition_by, names)
                )
            )
        return specs, params
