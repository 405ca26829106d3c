"""Consolidate the monthly files in a landing directory into one table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fareloom.config import MONTHLY_PATTERN, PASSENGERS, SOURCE_FILE
from fareloom.functions.missing import nan_to_null
from fareloom.functions.patterns import name_matches
from fareloom.operators.layouts import union_all
from fareloom.plans.workload import time_queries
from fareloom.sources import files
from fareloom.sources.csv import read_lookup, write_report
from fareloom.sources.landing import list_matching_entries, read_matching_entries
from fareloom.sources.tables import read_table, create_report_table, write_table

log = logging.getLogger(__name__)

# Fee columns that were added, renamed or dropped between schema versions.
DRIFTING_FEE_COLUMNS = ("airport_fee", "cordon_fee", "booking_fee")


def build_file_inventory(
    spark: SparkSession, landing_dir: str, pattern: str = MONTHLY_PATTERN
) -> DataFrame:
    """Return the row count, passenger total and non-missing drifting fee counts per matching file.

    Empty files are included.
    """
    file_rows = [
        {SOURCE_FILE: name}
        for name in list_matching_entries(spark, landing_dir, pattern)
    ]
    trips = read_matching_entries(spark, landing_dir, pattern)
    missing_fees = {
        fee: lit(None).cast("double")
        for fee in DRIFTING_FEE_COLUMNS
        if fee not in trips.columns
    }
    file_stats = (
        trips.withColumns(missing_fees)
        .groupBy(SOURCE_FILE)
        .agg(
            count("*").alias("n_rows"),
            F.sum(nan_to_null(PASSENGERS).cast("double")).alias("passenger_sum"),
            *[
                count(nan_to_null(fee)).alias(f"n_{fee}")
                for fee in DRIFTING_FEE_COLUMNS
            ],
        )
    )
    inventory = create_report_table(spark, file_rows, f"{SOURCE_FILE} string").join(
        file_stats, SOURCE_FILE, "left"
    )
    return inventory.fillna(
        0, [name for name in file_stats.columns if name.startswith("n_")]
    )


def consolidate(
    spark: SparkSession,
    landing_dir: str,
    output_path: str,
    pattern: str = MONTHLY_PATTERN,
) -> DataFrame:
    """Write all matching files to one Parquet table without a shuffle, and return that table.

    A rerun overwrites the table. The output may be inside the landing directory but must not match
    the pattern, or the next run would read it as input and duplicate every row.
    """
    _require_output_outside_inputs(spark, output_path, landing_dir, pattern)
    return write_table(read_matching_entries(spark, landing_dir, pattern), output_path)


def run_consolidated_workload(
    spark: SparkSession,
    landing_dir: str,
    lookup_path: str,
    output_path: str,
    report_path: str,
    pattern: str = MONTHLY_PATTERN,
    month_file: str | None = None,
) -> DataFrame:
    """Run the six queries on one file, consolidate all files, and rerun them on the written table.

    ``month_file`` names the single file and defaults to the last match. Both the returned summary
    and the timing report have a ``scope`` of ``month`` or ``all``.
    """
    files.require_disjoint_paths(spark, lookup_path, output_path, report_path)
    for path in (output_path, report_path):
        _require_output_outside_inputs(spark, path, landing_dir, pattern)
    month_file = month_file or list_matching_entries(spark, landing_dir, pattern)[-1]

    def read_month_inputs() -> tuple[DataFrame, DataFrame]:
        trips = read_matching_entries(spark, landing_dir, pattern).filter(
            col(SOURCE_FILE) == month_file
        )
        return trips, read_lookup(spark, lookup_path)

    month_run = time_queries(read_month_inputs)
    if not month_run.n_rows:
        log.warning("no matching file named %s has any rows", month_file)
    consolidate(spark, landing_dir, output_path, pattern)
    full_run = time_queries(
        lambda: (read_table(spark, output_path), read_lookup(spark, lookup_path))
    )

    write_report(
        _union_with_scope(month=month_run.timings(), all=full_run.timings()),
        report_path,
    )
    return _union_with_scope(month=month_run.summary(), all=full_run.summary())


def _union_with_scope(**tables: DataFrame) -> DataFrame:
    scoped = [
        table.select(lit(scope).alias("scope"), "*") for scope, table in tables.items()
    ]
    return union_all(scoped)


def _require_output_outside_inputs(
    spark: SparkSession, output_path: str, landing_dir: str, pattern: str
) -> None:
    if files.is_within(spark, landing_dir, output_path):
        raise ValueError(f"writing to {output_path} would replace the landing folder")
    if files.is_within(spark, output_path, landing_dir):
        relative_path = files.qualify_path(spark, output_path).removeprefix(
            files.qualify_path(spark, landing_dir)
        )
        if name_matches(relative_path.split("/")[1], pattern):
            raise ValueError(f"the output {output_path} would itself match {pattern}")
