"""Parquet sinks with exactly-once semantics across restarts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from fareloom.functions.columns import all_of
from fareloom.session import (
    SHUFFLE_PARTITIONS_KEY,
    get_shuffle_partitions,
    with_settings,
)
from fareloom.sources import files
from fareloom.sources.tables import (
    CONCURRENT_WRITER_SETTINGS,
    read_table,
    replace_partitions,
    write_table,
)

PERIOD = "period"


@dataclass(frozen=True)
class Output:
    """The output directory and trigger interval of a streaming job.

    Restarting a job on the same directory resumes from its checkpoint. If ``every`` is set, e.g. to
    ``"1 minute"``, the job keeps running; otherwise it processes the available files and stops.
    """

    folder: str
    every: str | None = None

    @property
    def table(self) -> str:
        """Path of the output Parquet table."""
        return files.join_path(self.folder, "table")

    @property
    def checkpoint(self) -> str:
        """Path of the checkpoint, which tracks processed files and aggregation state."""
        return files.join_path(self.folder, "checkpoint")

    @property
    def staging(self) -> str:
        """Path where the merged partitions of the latest upsert are staged."""
        return files.join_path(self.folder, "staging")


@dataclass(frozen=True)
class StreamingTable:
    """A handle to a started streaming query and its output table."""

    spark: SparkSession
    query: StreamingQuery
    location: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the current contents of the output table."""
        return read_table(self.spark, self.location, self.schema).drop(PERIOD)

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the final table."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.read()


def append_rows(stream: DataFrame, output: Output) -> StreamingTable:
    """Append the stream's rows. The file sink's metadata log hides files left by failed batches."""
    return _start_query(
        stream,
        stream.writeStream.format("parquet").option("path", output.table),
        output,
    )


def publish_totals(totals: DataFrame, output: Output) -> StreamingTable:
    """Overwrite a small aggregate table after each batch, once the new result is fully staged."""

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        replace_partitions(
            batch_df.withColumn(PERIOD, lit("all")), output.table, [PERIOD]
        )

    return _start_query(
        totals,
        totals.writeStream.outputMode("complete").foreachBatch(write_batch),
        output,
    )


def upsert_groups(
    aggregates: DataFrame,
    keys: Sequence[str],
    output: Output,
    period: Column | None = None,
    max_state_stores: int = 4,
) -> StreamingTable:
    """Upsert the groups updated by each micro-batch into the output table.

    The table is partitioned by ``period``, a non-null expression over the keys, and only changed
    partitions are rewritten. Each is written as one file, so choose a period that holds at most a
    few million groups.

    Spark keeps one state store per shuffle partition and commits each in every batch. A partition
    count sized for raw trips is far too high for their aggregates, so ``max_state_stores`` caps it.
    """
    with_period = aggregates.withColumn(
        PERIOD, lit("all") if period is None else period
    )

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        upsert_batch(updates, batch_id, keys, output)

    num_partitions = min(
        get_shuffle_partitions(aggregates.sparkSession), max_state_stores
    )
    # Apply the writer settings up front to avoid creating a new session for each batch.
    writer = with_settings(
        with_period,
        {SHUFFLE_PARTITIONS_KEY: num_partitions} | CONCURRENT_WRITER_SETTINGS,
    ).writeStream
    return _start_query(
        aggregates, writer.outputMode("update").foreachBatch(write_batch), output
    )


def upsert_batch(
    updates: DataFrame, batch_id: int, keys: Sequence[str], output: Output
) -> None:
    """Upsert one micro-batch of updated groups. Idempotent, even after a partial failure.

    A failure during a partition overwrite would lose the unchanged groups, which the stream never
    re-emits. The merged partitions are therefore fully staged first, and a retry that finds staging
    complete publishes them instead of merging again.
    """
    spark = updates.sparkSession
    if batch_id == 0:
        write_table(updates.repartition(PERIOD), output.table, [PERIOD])
        return

    staging_marker = files.join_path(output.staging, f"_batch-{batch_id}")
    updates.persist()
    try:
        # Collecting the affected partitions also consumes the whole batch, which commits its state.
        periods = [period for (period,) in updates.select(PERIOD).distinct().collect()]
        if not files.exists(spark, staging_marker):
            target = read_table(spark, output.table, updates.schema)
            join_condition = all_of(
                target[key].eqNullSafe(updates[key]) for key in keys
            )
            unchanged = target.filter(target[PERIOD].isin(periods)).join(
                updates, join_condition, "anti"
            )
            write_table(
                unchanged.unionByName(updates).repartition(PERIOD), output.staging
            )
            files.touch(spark, staging_marker)
    finally:
        updates.unpersist()
    replace_partitions(
        read_table(spark, output.staging, updates.schema), output.table, [PERIOD]
    )


def _start_query(
    df: DataFrame, writer: DataStreamWriter, output: Output
) -> StreamingTable:
    spark = df.sparkSession
    files.make_folder(spark, output.table)
    trigger = (
        {"processingTime": output.every} if output.every else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", output.checkpoint)
        .trigger(**trigger)
        .start()
    )
    return StreamingTable(spark, query, output.table, df.schema)
