import pytest
from pyspark.sql import functions as F

from filmstrata.operators.sizing import estimate_input_bytes
from filmstrata.sinks.partitions import PartitionedTable
from filmstrata.sinks.task_sizes import smaller_tasks
from filmstrata.workspace import materialize
from tests.support import bag, configured, data_files

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_partitioned_writes_and_rewrites_use_smaller_tasks_than_scans(spark, layer):
    cores = spark.sparkContext.defaultParallelism
    df = materialize(
        spark.range(8000, numPartitions=8 * cores).withColumn("year", F.lit(2020)),
        "rows",
    )
    with configured(
        spark,
        {
            MAX_PARTITION_BYTES_KEY: str(estimate_input_bytes(df) // cores),
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        layer.write("things", df, partition_by=["year"])
        assert len(data_files(layer.location("things"))) >= 3 * cores
        PartitionedTable(layer, "things").put(df)
        assert len(data_files(layer.location("things"))) >= 3 * cores
    assert bag(layer.read("things")) == bag(df)


def test_smaller_tasks_is_reentrant_and_restores_settings_on_failure(spark):
    with configured(spark, {MAX_PARTITION_BYTES_KEY: "4m"}):
        original_settings = spark.conf.getAll
        with pytest.raises(InterruptedError), smaller_tasks(spark):
            with smaller_tasks(spark):
                assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(1 << 20)
            assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(1 << 20)
            raise InterruptedError
        assert spark.conf.getAll == original_settings
