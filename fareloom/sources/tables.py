"""Read and write Parquet tables, and build small report tables."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, spark_partition_id, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareloom.session import with_settings
from fareloom.sources import files

# Limits on how many partitions a task writes concurrently and how much it buffers for each.
MAX_OPEN_FILES = 32
CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)
}
ROW_GROUP_BYTES = 16 * 2**20


def read_table(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory. The directory may be empty if ``schema`` is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(files.escape_glob(location))


def write_table(
    df: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> DataFrame:
    """Write a Parquet table, overwriting by default, and return a DataFrame that reads it back."""
    if mode == "overwrite":
        files.require_replaceable(df.sparkSession, location)
    _create_writer(df, partition_by).parquet(location, mode=mode)
    return read_table(df.sparkSession, location, df.schema)


def replace_partitions(
    df: DataFrame, location: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the table partitions present in ``df`` (dynamic partition overwrite)."""
    writer = _create_writer(df, partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(location, mode="overwrite")


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance ``df`` if needed to limit the memory used by a partitioned write.

    A task with more output partitions than the open file limit would sort nearly all its input. If
    a scan of the partition columns finds such a task, the rows are shuffled by those columns.
    Adaptive query execution splits large partitions and coalesces small ones, so each task then
    gets about the advisory partition size, regardless of table size or skew.
    """
    task_partitions = df.select(
        spark_partition_id().alias("task"), struct(*partition_by)
    ).distinct()
    tasks_at_limit = (
        task_partitions.groupBy("task").count().where(col("count") >= MAX_OPEN_FILES)
    )
    return df if tasks_at_limit.isEmpty() else df.hint("rebalance", *partition_by)


def table_location(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return files.join_path(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_table(spark, table_location(data_dir, name))


def create_report_table(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Columns missing from a row are null.

    Converting through Arrow produces a local relation, which can be read without a Python worker.
    """
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def _create_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Create a writer that uses concurrent output file writers for partitioned writes.

    By default a task first sorts all its rows by partition, which takes about ten times their
    on-disk size in memory. Here it sorts only the rows left after it reaches the open file limit.
    """
    if not partition_by:
        return df.write
    if any(
        df.sparkSession.conf.get(key) != value
        for key, value in CONCURRENT_WRITER_SETTINGS.items()
    ):
        df = with_settings(df, CONCURRENT_WRITER_SETTINGS)
    return df.write.partitionBy(*partition_by).option(
        "parquet.block.size", ROW_GROUP_BYTES
    )
