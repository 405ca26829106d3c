"""A partitioned table loaded incrementally from batches of complete monthly files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType

from fareloom.config import SOURCE_FILE
from fareloom.functions.columns import quoted, require_columns
from fareloom.operators.lookup import filter_by_keys
from fareloom.sources import files
from fareloom.sources.tables import (
    read_table,
    repartition_for_write,
    replace_partitions,
    write_table,
)
from fareloom.workspace import materialize

_LEDGER_SCHEMA = StructType([StructField(SOURCE_FILE, StringType())])


class MonthlyTable:
    """A Parquet table partitioned by ``source_file``, with a ledger of fully loaded files.

    Each load overwrites the partitions for its files before recording them in the ledger. Loads
    are idempotent: retrying after a failure at any point leaves no partial or duplicate files.
    Rows are shuffled only if a task reads dozens of files, a large month is always written by many
    tasks, and loads never scan existing rows. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._rows = files.join_path(location, "rows")
        self._ledger = files.join_path(location, "ledger")
        self._layout = files.join_path(location, "layout")
        self._created = files.join_path(location, "_created")
        self._schema: StructType | None = None

    @property
    def schema(self) -> StructType:
        """The table schema, fixed by the first delivery."""
        if self._schema is None:
            self._schema = read_table(self._spark, self._layout).schema
        return self._schema

    def read(self) -> DataFrame:
        """Return all stored rows. Filtering on ``source_file`` enables partition pruning."""
        df = read_table(self._spark, self._rows, self.schema)
        # Spark reads an empty-string partition value back as null.
        return df.fillna({SOURCE_FILE: ""}).selectExpr(*map(quoted, self.schema.names))

    def loaded_files(self) -> DataFrame:
        """Return the ``source_file`` of every fully loaded file."""
        return read_table(self._spark, self._ledger, _LEDGER_SCHEMA)

    def append_missing(self, delivery: DataFrame) -> DataFrame:
        """Append the delivered files whose names are not yet in the ledger.

        Returns one row per file in the table with its ``action``: ``appended``, ``skipped`` if it
        was redelivered after being loaded, or ``kept`` if it was not in this delivery.
        """
        delivery = self._admit(delivery)
        file_status_df = self._compare(delivery)
        self._write(
            filter_by_keys(delivery, _get_new_file_names(file_status_df)),
            file_status_df,
        )
        return file_status_df.select(SOURCE_FILE, _action("appended", "skipped"))

    def replace_files(self, delivery: DataFrame) -> DataFrame:
        """Load all delivered files, overwriting any previous version with the same name.

        Returns one row per file in the table with its ``action``: ``added``, ``replaced``, or
        ``kept`` if it was not in this delivery.
        """
        delivery = self._admit(delivery)
        file_status_df = self._compare(delivery)
        self._write(delivery, file_status_df)
        return file_status_df.select(SOURCE_FILE, _action("added", "replaced"))

    def _admit(self, delivery: DataFrame) -> DataFrame:
        """Create the table if needed, validate the delivery's schema and align its column order."""
        require_columns(delivery, [SOURCE_FILE])
        if not files.exists(self._spark, self._created):
            self._schema = write_table(delivery.limit(0), self._layout).schema
            files.make_folder(self._spark, self._rows)
            files.make_folder(self._spark, self._ledger)
            files.touch(self._spark, self._created)
        expected = _column_signatures(self.schema)
        actual = _column_signatures(delivery.schema)
        if expected != actual:
            raise ValueError(
                f"the delivery does not fit the table: it lacks {sorted(expected - actual)} "
                f"and brings {sorted(actual - expected)}"
            )
        return delivery.selectExpr(*map(quoted, self.schema.names))

    def _compare(self, delivery: DataFrame) -> DataFrame:
        """Return ``stored`` and ``delivered`` flags for each file in the ledger or the delivery."""
        file_name = coalesce(
            SOURCE_FILE, raise_error(f"a delivered row has no {SOURCE_FILE}")
        )
        delivered_df = delivery.select(
            file_name.alias(SOURCE_FILE), lit(True).alias("arrives")
        )
        stored_df = self.loaded_files().withColumn("arrives", lit(False))
        return materialize(
            delivered_df.unionByName(stored_df)
            .groupBy(SOURCE_FILE)
            .agg(
                F.max("arrives").alias("delivered"),
                F.max(~col("arrives")).alias("stored"),
            )
        )

    def _write(self, df: DataFrame, names: DataFrame) -> None:
        replace_partitions(
            repartition_for_write(df, [SOURCE_FILE]), self._rows, [SOURCE_FILE]
        )
        write_table(_get_new_file_names(names), self._ledger, mode="append")


def _get_new_file_names(names: DataFrame) -> DataFrame:
    return names.filter(~col("stored")).select(SOURCE_FILE)


def _column_signatures(schema: StructType) -> set[str]:
    return {f"{field.name.lower()} {field.dataType.simpleString()}" for field in schema}


def _action(if_new: str, if_existing: str) -> Column:
    action = (
        when(~col("delivered"), "kept")
        .when(col("stored"), if_existing)
        .otherwise(if_new)
    )
    return action.alias("action")
