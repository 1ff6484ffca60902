"""Catalog tables stored as Snappy Parquet, and the layers that group them."""

import threading
import uuid
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmstrata import filesystem
from filmstrata.operators.sizing import SMALL_INPUT_TASKS, fits_one_task
from filmstrata.session import get_shuffle_partitions
from filmstrata.sinks.task_sizes import smaller_tasks
from filmstrata.workspace import ScratchFolder

_DESCRIPTOR = "_table.json"
_STORAGE_SLOTS = ("a", "b")

# Concurrent jobs may race to register the same table on first read.
_registration_lock = threading.Lock()


def quoted(*names: str) -> str:
    """Return a dot-separated SQL identifier with each part backtick-quoted."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def cluster_by_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition by ``columns`` so that each table partition gets one file instead of one per task.

    Skewed values are still split across tasks. For large inputs, adaptive query execution (AQE) handles
    skew and file sizing. AQE would coalesce a small input into a single task regardless of the number of
    output files, so small inputs are range-partitioned into a few evenly sized tasks.
    """
    is_large = not fits_one_task(rows)
    if is_large and rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return rows.hint("rebalance", *columns)
    num_partitions = (
        get_shuffle_partitions(rows.sparkSession) if is_large else SMALL_INPUT_TASKS
    )
    tiebreaker = F.hash(*map(quoted, rows.columns), F.spark_partition_id())
    return (
        rows.withColumn("_tie", tiebreaker)
        .repartitionByRange(num_partitions, F.hash(*columns), "_tie")
        .drop("_tie")
    )


def save_table(
    rows: DataFrame,
    name: str,
    *,
    path: str | None = None,
    mode: str = "overwrite",
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Save ``rows`` as the catalog table ``name``, at ``path`` if given and otherwise in the warehouse."""
    options = {"partitionOverwriteMode": "static"}
    if file_format == "parquet":
        options["compression"] = "snappy"
    if path:
        options["path"] = path
    rows.write.saveAsTable(
        name, file_format, mode, list(partition_by) or None, **options
    )


class TableReader(Protocol):
    """Interface for reading tables by name."""

    def read(self, table: str) -> DataFrame: ...


@dataclass(frozen=True)
class Descriptor:
    """Metadata for a committed table: schema, properties, layout, active storage slot and load ID."""

    schema: StructType
    partition_by: Sequence[str] = ()
    properties: Mapping[str, Any] = field(default_factory=dict)
    bucket_by: str | None = None
    buckets: int = 0
    copy: str = _STORAGE_SLOTS[0]
    load_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def from_json(cls, metadata: Mapping[str, Any]) -> "Descriptor":
        return cls(**{**metadata, "schema": StructType.fromJson(metadata["schema"])})

    def to_json(self) -> dict[str, Any]:
        return vars(self) | {"schema": self.schema.toNullable().jsonValue()}

    def ddl(self, *, replacing: bool = False) -> str:
        """Return the DDL following ``CREATE TABLE <name>``. Set ``replacing`` if the location will be overwritten."""
        options = ["compression 'snappy'", "partitionOverwriteMode 'static'"]
        if replacing and not self.partition_by:
            # Stop Spark from inferring partition columns from the table being replaced.
            options.append("recursiveFileLookup 'true'")
        clauses = [
            f"({self.schema.toNullable().toDDL()})",
            f"USING parquet OPTIONS ({', '.join(options)})",
        ]
        clauses.append(f"COMMENT '{self.load_id}'")
        if self.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quoted, self.partition_by))})"
            )
        if self.bucket_by:
            key = quoted(self.bucket_by)
            clauses.append(
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS"
            )
        return " ".join(clauses)


def _move_partition_columns_last(
    schema: StructType, partition_by: Sequence[str]
) -> StructType:
    return StructType(
        [
            schema[name]
            for name in [
                *(n for n in schema.names if n not in partition_by),
                *partition_by,
            ]
        ]
    )


@dataclass(frozen=True)
class Layer:
    """A catalog database that stores each table in its own subfolder of ``folder``.

    Writes go to the inactive storage slot, which becomes active on completion, so a failed write
    leaves the previous version intact. Metadata is stored alongside the data, so a new session can
    discover committed tables without a persistent metastore.
    """

    spark: SparkSession
    database: str
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Layer":
        """Create a temporary layer for a single run in the shared scratch folder."""
        folder = ScratchFolder(spark, label)
        return cls(spark, folder.name, folder.path)

    def sql_name(self, table: str) -> str:
        return quoted(self.database, table)

    def path(self, table: str, *names: str) -> str:
        return filesystem.join(
            filesystem.qualify_path(self.spark, self.folder), table, *names
        )

    def location(self, table: str, *names: str) -> str:
        """Return the path of the table's active storage slot, or a path under it."""
        return self.path(table, self.descriptor(table).copy, *names)

    def create_database(self) -> None:
        location = filesystem.qualify_path(self.spark, self.folder)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION ?",
            [location],
        )

    def use(self) -> None:
        """Set this layer as the session's current database so that SQL can use unqualified table names."""
        self.create_database()
        for table in self.tables():
            self.read(table)
        self.spark.sql(f"USE {quoted(self.database)}")

    def descriptor(self, table: str) -> Descriptor | None:
        metadata = filesystem.read_marker(self.spark, self.path(table, _DESCRIPTOR))
        return None if metadata is None else Descriptor.from_json(metadata)

    def partition_columns(self, table: str) -> list[str]:
        descriptor = self.descriptor(table)
        return list(descriptor.partition_by) if descriptor else []

    def has(self, table: str) -> bool:
        return (
            self.spark.catalog.tableExists(self.sql_name(table))
            or self.descriptor(table) is not None
        )

    def tables(self) -> list[str]:
        """List the committed tables in the layer's folder."""
        return [
            name
            for name in filesystem.list_child_names(self.spark, self.folder)
            if self.descriptor(name)
        ]

    def read(self, table: str) -> DataFrame:
        """Read the current version of the table, even if another session loaded or replaced it."""
        with _registration_lock:
            if (descriptor := self.descriptor(table)) and self._registered_load(
                table
            ) != descriptor.load_id:
                self.attach(table, self.path(table, descriptor.copy), descriptor)
        return self.spark.table(self.sql_name(table))

    def refresh(self, table: str) -> None:
        """Invalidate the table's cached file listing after files are added outside the catalog."""
        if self.spark.catalog.tableExists(self.sql_name(table)):
            self.spark.catalog.refreshTable(self.sql_name(table))

    def attach(self, table: str, path: str, descriptor: Descriptor) -> None:
        """Register existing Parquet files as a table in this layer without copying them."""
        staging_table = self._draft(table, path, descriptor.ddl())
        if descriptor.partition_by:
            self.spark.catalog.recoverPartitions(staging_table)
        self._register(table, staging_table)

    def write(
        self,
        table: str,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, Any] | None = None,
        in_place: bool = False,
    ) -> DataFrame:
        """Overwrite the table with ``rows``, which may be read from it, and return it with partition columns last.

        ``in_place`` uses a single storage slot. Use it only if nothing reads the table until the write succeeds.
        """
        schema = _move_partition_columns_last(rows.schema, partition_by)
        return self._store(
            table, rows, Descriptor(schema, partition_by, properties or {}), in_place
        )

    def write_bucketed(
        self, table: str, rows: DataFrame, key: str, num_buckets: int
    ) -> DataFrame:
        """Like ``write``, but deduplicate and bucket by ``key``. Equal bucket counts allow joins without a shuffle."""
        descriptor = Descriptor(rows.schema, bucket_by=key, buckets=num_buckets)
        return self._store(
            table, rows.repartition(num_buckets, key).dropDuplicates([key]), descriptor
        )

    def create(
        self,
        table: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        **properties: Any,
    ) -> None:
        """Create an empty table."""
        descriptor = Descriptor(
            _move_partition_columns_last(schema, partition_by), partition_by, properties
        )
        self._switch(
            table,
            self._draft(table, self.path(table, descriptor.copy), descriptor.ddl()),
            descriptor,
        )

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows by column name, creating the table if needed, and return the full table.

        New columns are added to the schema and are null for existing rows. Existing files are not rewritten.
        """
        if not self.has(table):
            return self.write(table, rows)
        schema = self.read(table).schema
        if new_fields := [
            column
            for column in rows.schema.toNullable()
            if column.name not in schema.names
        ]:
            descriptor = self.descriptor(table)
            merged_schema = _move_partition_columns_last(
                StructType([*schema, *new_fields]), descriptor.partition_by
            )
            self._describe(table, replace(descriptor, schema=merged_schema))
            self.spark.sql(
                f"ALTER TABLE {self.sql_name(table)} ADD COLUMNS ({StructType(new_fields).toDDL()})"
            )
        rows.select(*map(quoted, self.read(table).columns)).write.insertInto(
            self.sql_name(table)
        )
        # A streaming micro-batch belongs to a cloned session, and the insert refreshes only that session's cache.
        self.refresh(table)
        return self.read(table)

    def note(self, table: str, **properties: Any) -> None:
        """Set properties on an existing table. They persist until the table is replaced."""
        descriptor = self.descriptor(table)
        self._describe(
            table,
            replace(descriptor, properties={**descriptor.properties, **properties}),
        )

    def _store(
        self,
        table: str,
        rows: DataFrame,
        descriptor: Descriptor,
        in_place: bool = False,
    ) -> DataFrame:
        if not in_place and (current := self.descriptor(table)):
            descriptor = replace(
                descriptor,
                copy=next(slot for slot in _STORAGE_SLOTS if slot != current.copy),
            )
        # Inserting into an existing table registers partitions as they are written, which avoids
        # a full partition listing afterwards.
        staging_table = self._draft(
            table, self.path(table, descriptor.copy), descriptor.ddl(replacing=True)
        )
        with (
            smaller_tasks(rows.sparkSession)
            if descriptor.partition_by
            else nullcontext()
        ):
            rows.select(*map(quoted, descriptor.schema.names)).write.insertInto(
                staging_table, overwrite=True
            )
        self._switch(table, staging_table, descriptor)
        return self.spark.table(self.sql_name(table))

    def _registered_load(self, table: str) -> str | None:
        catalog = self.spark.catalog
        name = self.sql_name(table)
        return catalog.getTable(name).description if catalog.tableExists(name) else None

    def _describe(self, table: str, descriptor: Descriptor) -> None:
        filesystem.write_marker(
            self.spark, self.path(table, _DESCRIPTOR), descriptor.to_json()
        )

    def _draft(self, table: str, path: str, ddl: str) -> str:
        """Create a staging table to use until the load completes, and return its name."""
        staging_table = self.sql_name(f"{table}__loading")
        self.create_database()
        self.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
        self.spark.sql(
            f"CREATE TABLE {staging_table} {ddl} LOCATION ?",
            [filesystem.qualify_path(self.spark, path)],
        )
        return staging_table

    def _register(self, table: str, staging_table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name(table)}")
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.sql_name(table)}")

    def _switch(self, table: str, staging_table: str, descriptor: Descriptor) -> None:
        with _registration_lock:
            self._describe(table, descriptor)
            self._register(table, staging_table)
