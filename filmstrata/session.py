"""Spark session setup for the lakehouse jobs. Endpoints and credentials are always supplied by the caller."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    # Above 2,000 shuffle partitions Spark reports only average block sizes, which would hide a skewed partition.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A run generates more classes than the default codegen cache holds (100), so many would be recompiled.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Each streaming query runs in a cloned session. With an isolated class loader, it would recompile everything.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_TASKS = 16


@dataclass(frozen=True)
class ObjectStore:
    """An S3-compatible store for ``s3a://`` paths. Uses the default credential chain if no keys are given."""

    endpoint: str
    access_key: str | None = None
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool = True

    def settings(self) -> dict[str, str]:
        s3a_options = {
            "endpoint": self.endpoint,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "path.style.access": str(self.path_style).lower(),
            "connection.ssl.enabled": str(
                not self.endpoint.startswith("http://")
            ).lower(),
        }
        return {
            f"spark.hadoop.fs.s3a.{key}": value
            for key, value in s3a_options.items()
            if value is not None
        }


def catalog_settings(
    name: str, connector_class: str, options: Mapping[str, str]
) -> dict[str, str]:
    """Return the session settings that register an external database as the catalog ``name``."""
    prefix = f"spark.sql.catalog.{name}"
    return {prefix: connector_class} | {
        f"{prefix}.{key}": value for key, value in options.items()
    }


def build_session(
    app_name: str = "filmstrata",
    *,
    master: str | None = None,
    metastore_uri: str | None = None,
    object_store: ObjectStore | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``metastore_uri`` is given, tables are registered in that Hive metastore."""
    builder = SparkSession.builder.appName(app_name).config(map=_DEFAULTS)
    if master:
        builder = builder.master(master)
    if metastore_uri:
        builder = builder.config(
            "spark.hadoop.hive.metastore.uris", metastore_uri
        ).enableHiveSupport()
    if object_store:
        builder = builder.config(map=object_store.settings())
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    if spark.conf.get(_LISTING_TASKS, None) is None:
        # By default, partition discovery launches one task per directory.
        spark.conf.set(
            _LISTING_TASKS,
            max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS),
        )
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
