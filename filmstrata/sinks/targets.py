"""Serving targets: Parquet tables exposed through catalog views, or an external database via its connector."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata import filesystem
from filmstrata.functions.values import NUMERIC_TYPES, TEXT, parse
from filmstrata.session import catalog_settings
from filmstrata.sinks.tables import Layer, quoted
from filmstrata.workspace import ScratchFolder

# Folders for the marker files that track each table's last validated copy and its published copy.
_LOADED, _SERVED = "_loaded", "_served"


class LoadRejectedError(RuntimeError):
    """Raised when a load fails schema or row count validation and is not published."""


@dataclass(frozen=True)
class ServedTable:
    """The schema and layout contract of a serving table."""

    name: str
    columns: Mapping[str, str]
    sort_by: Sequence[str]
    partition_by: Sequence[str] = ()

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns by name and cast them. Invalid numeric strings become null."""
        source_types = dict(rows.dtypes)
        if missing := [name for name in self.columns if name not in source_types]:
            raise LoadRejectedError(
                f"{self.name}: the source lacks the columns {missing}"
            )
        typed_columns = (
            (
                parse(name, dtype)
                if source_types[name] == TEXT and dtype in NUMERIC_TYPES
                else F.col(name).cast(dtype)
            ).alias(name)
            for name, dtype in self.columns.items()
        )
        return rows.select(*typed_columns)

    def in_order(self, rows: DataFrame) -> DataFrame:
        """Sort ``rows`` so that each file covers a narrow range of the sort key, enabling data skipping.

        A hash tiebreaker spreads skewed values, such as null, across files. Range partitioning is skipped
        when sorting only by partition columns.
        """
        sort_columns = list(dict.fromkeys([*self.partition_by, *self.sort_by]))
        if len(sort_columns) > len(self.partition_by):
            rows = rows.repartitionByRange(*sort_columns, F.hash(*self.columns))
        return rows.sortWithinPartitions(*sort_columns)

    def verify(self, loaded_df: DataFrame, expected_count: int) -> None:
        if dict(loaded_df.dtypes) != dict(self.columns):
            raise LoadRejectedError(
                f"{self.name}: loaded {dict(loaded_df.dtypes)}, declared {dict(self.columns)}"
            )
        if (loaded_count := loaded_df.count()) != expected_count:
            raise LoadRejectedError(
                f"{self.name}: loaded {loaded_count} rows, expected {expected_count}"
            )


class ServingTarget(ABC):
    """A destination with separate load and publish steps, so related tables can all be loaded before publishing."""

    @abstractmethod
    def create_database(self) -> None:
        """Create the serving database if it does not exist."""

    @abstractmethod
    def load(self, table: ServedTable, rows: DataFrame, expected_count: int) -> None:
        """Stage and validate ``rows`` without changing the published data."""

    @abstractmethod
    def publish(self, table: str) -> None:
        """Publish the table's latest load if it passed validation. This operation is idempotent."""

    @abstractmethod
    def serves(self, table: str) -> bool:
        """Return whether the table has been published."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the published version of the table."""

    def replace(self, table: ServedTable, rows: DataFrame, expected_count: int) -> None:
        """Load and publish a single table."""
        self.load(table, rows, expected_count)
        self.publish(table.name)


@dataclass(frozen=True)
class ParquetTarget(ServingTarget):
    """Serves each table as a view over one of two stored copies.

    Loading writes to the inactive copy, and publishing points the view at it. The switch is atomic for
    readers, and in-flight queries can finish on the old copy.
    """

    layer: Layer

    def create_database(self) -> None:
        self.layer.create_database()

    def load(self, table: ServedTable, rows: DataFrame, expected_count: int) -> None:
        published = self._recorded(_SERVED, table.name)
        if published:
            # A previous run may have stopped between writing the marker and updating the view.
            self._turn_view(table.name, published)
        inactive_copy = (
            f"{table.name}__b"
            if published and published["copy"].endswith("__a")
            else f"{table.name}__a"
        )
        self._record(_LOADED, table.name, {})
        loaded_df = self.layer.write(
            inactive_copy,
            table.in_order(rows),
            partition_by=table.partition_by,
            in_place=True,
        )
        table.verify(loaded_df, expected_count)
        self._record(
            _LOADED, table.name, {"copy": inactive_copy, "columns": list(table.columns)}
        )

    def publish(self, table: str) -> None:
        if marker := self._recorded(_LOADED, table):
            self._record(_SERVED, table, marker)
            self._turn_view(table, marker)

    def serves(self, table: str) -> bool:
        return bool(self._recorded(_SERVED, table))

    def read(self, table: str) -> DataFrame:
        view = self.layer.sql_name(table)
        if not self.layer.spark.catalog.tableExists(view) and (
            marker := self._recorded(_SERVED, table)
        ):
            self._turn_view(table, marker)
        return self.layer.spark.table(view)

    def use(self) -> None:
        """Set this as the session's current database so that SQL can use unqualified serving table names."""
        for name in filesystem.list_child_names(
            self.layer.spark, self.layer.path(_SERVED)
        ):
            if name.endswith(".json"):
                self.read(name.removesuffix(".json"))
        self.layer.spark.sql(f"USE {quoted(self.layer.database)}")

    def _recorded(self, state: str, table: str) -> dict | None:
        return filesystem.read_marker(
            self.layer.spark, self.layer.path(state, f"{table}.json")
        )

    def _record(self, state: str, table: str, marker: dict) -> None:
        filesystem.write_marker(
            self.layer.spark, self.layer.path(state, f"{table}.json"), marker
        )

    def _turn_view(self, table: str, marker: dict) -> None:
        spark = self.layer.spark
        view = self.layer.sql_name(table)
        self.layer.read(marker["copy"])
        command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
        columns = ", ".join(map(quoted, marker["columns"]))
        spark.sql(
            f"{command} VIEW {view} AS SELECT {columns} FROM {self.layer.sql_name(marker['copy'])}"
        )


@dataclass(frozen=True)
class CatalogTarget(ServingTarget):
    """Serves tables from an external database, which tasks write to directly through its catalog connector.

    ``table_properties`` are passed to the connector. Values may contain ``{sort_by}`` and ``{partition_by}``
    placeholders, as in ``{"order_by": "{sort_by}"}``; properties that render as empty are omitted.
    Set ``partitioned`` for connectors that support ``PARTITIONED BY``, and ``upper_case`` for databases that
    normalize table names to uppercase.
    """

    spark: SparkSession
    catalog: str
    namespace: str
    provider: str | None = None
    table_properties: Mapping[str, str] = field(default_factory=dict)
    partitioned: bool = False
    upper_case: bool = False

    @classmethod
    def embedded(cls, spark: SparkSession) -> "CatalogTarget":
        """Create a target backed by a temporary embedded Derby database, for local testing without a server."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "executors cannot reach an embedded database; configure a catalog connector"
            )
        folder = ScratchFolder(spark, "database")
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        connector = (
            "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
        )
        url = f"jdbc:derby:{folder.child('data').removeprefix('file:')};create=true"
        for key, value in catalog_settings(
            folder.name, connector, {"url": url}
        ).items():
            spark.conf.set(key, value)
        return cls(spark, folder.name, "serving", upper_case=True)

    def load(self, table: ServedTable, rows: DataFrame, expected_count: int) -> None:
        staging_table = f"{table.name}__loading"
        validated_table = f"{table.name}__loaded"
        self._drop(validated_table)
        self.spark.sql(self.create_statement(table, staging_table))
        rows.writeTo(self._sql_name(staging_table)).append()
        table.verify(self.read(staging_table), expected_count)
        self._rename(staging_table, validated_table)

    def publish(self, table: str) -> None:
        validated_table = f"{table}__loaded"
        if self.spark.catalog.tableExists(self._sql_name(validated_table)):
            self._drop(table)
            self._rename(validated_table, table)

    def serves(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._sql_name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._sql_name(table))

    def create_database(self) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted(self.catalog, self.namespace)}"
        )

    def create_statement(self, table: ServedTable, name: str) -> str:
        columns = ", ".join(
            f"{quoted(column)} {dtype}" for column, dtype in table.columns.items()
        )
        clauses = [f"CREATE OR REPLACE TABLE {self._sql_name(name)} ({columns})"]
        if self.provider:
            clauses.append(f"USING {self.provider}")
        if self.partitioned and table.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quoted, table.partition_by))})"
            )
        layout = {
            "sort_by": ",".join(table.sort_by),
            "partition_by": ",".join(table.partition_by),
        }
        properties = {
            key: value.format(**layout) for key, value in self.table_properties.items()
        }
        if pairs := [
            f"{_quote_sql_literal(key)} = {_quote_sql_literal(value)}"
            for key, value in properties.items()
            if value
        ]:
            clauses.append(f"TBLPROPERTIES ({', '.join(pairs)})")
        return " ".join(clauses)

    def _drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self._sql_name(table)}")

    def _rename(self, table: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._sql_name(table)} RENAME TO {quoted(self.namespace, self._cased(new_name))}"
        )

    def _cased(self, table: str) -> str:
        return table.upper() if self.upper_case else table

    def _sql_name(self, table: str) -> str:
        return quoted(self.catalog, self.namespace, self._cased(table))


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
