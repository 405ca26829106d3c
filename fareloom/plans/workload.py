"""Benchmark six queries on raw trips: read, count, formula, stddev, grouped mean and join."""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regr_slope

from fareloom.config import DISTANCE, LIBRARY, PASSENGERS, SOURCE_FILE
from fareloom.functions.fares import fare_formula
from fareloom.operators.lookup import join_count
from fareloom.operators.means import compute_group_mean
from fareloom.operators.profile import non_null_counts
from fareloom.operators.spread import sample_stddev
from fareloom.sources import files
from fareloom.sources.csv import read_lookup, write_report
from fareloom.sources.monthly_table import MonthlyTable
from fareloom.sources.tables import read_table, create_report_table
from fareloom.workspace import materialize

log = logging.getLogger(__name__)

# Operation labels used in reports.
READ_STEP = "1. Read Data"
COUNT_STEP = "2. Count Operation"
FORMULA_STEP = "3. Complex Arithmetic"
STDDEV_STEP = "4. Standard Deviation"
GROUP_MEAN_STEP = "5. GroupBy Mean"
JOIN_STEP = "6. Join & Count"


@dataclass(frozen=True)
class WorkloadResult:
    """Results of the six benchmark queries and their durations in seconds."""

    n_rows: int
    n_non_null: dict[str, int]
    formula_sum: float | None
    distance_stddev: float | None
    means: DataFrame
    n_joined: int
    durations: dict[str, float]

    def timings(self) -> DataFrame:
        """Return the timing report: ``operation``, ``library`` and ``duration`` per query."""
        rows = [
            {"operation": operation, "library": LIBRARY, "duration": duration}
            for operation, duration in self.durations.items()
        ]
        schema = "operation string, library string, duration double"
        return create_report_table(self.means.sparkSession, rows, schema)

    def results(self) -> DataFrame:
        """Return one row per result ``value``, with its query's ``operation`` and ``duration``."""
        step_results = [
            (READ_STEP, None, self.n_rows),
            *[(COUNT_STEP, name, count) for name, count in self.n_non_null.items()],
            (FORMULA_STEP, None, self.formula_sum),
            (STDDEV_STEP, None, self.distance_stddev),
            (JOIN_STEP, None, self.n_joined),
        ]
        seconds = self.durations
        rows = [
            {
                "operation": step,
                "column_name": name,
                "value": value,
                "duration": seconds[step],
            }
            for step, name, value in step_results
        ]
        schema = "operation string, column_name string, value double, duration double"
        means = self.means.select(
            lit(GROUP_MEAN_STEP).alias("operation"),
            PASSENGERS,
            col("mean_fare_amount").alias("value"),
            lit(seconds[GROUP_MEAN_STEP]).alias("duration"),
        )
        return (
            create_report_table(self.means.sparkSession, rows, schema)
            .unionByName(means, allowMissingColumns=True)
            .select("operation", "column_name", PASSENGERS, "value", "duration")
        )

    def summary(self) -> DataFrame:
        """Return the mean fare per passenger count, with table-level metrics on every row."""
        return self.means.select(
            col(PASSENGERS).cast("double"),
            "mean_fare_amount",
            lit(self.n_rows).cast("bigint").alias("n_rows"),
            lit(sum(self.n_non_null.values())).cast("bigint").alias("n_values"),
            lit(self.formula_sum).cast("double").alias("formula_sum"),
            lit(self.distance_stddev).cast("double").alias("distance_stddev"),
            lit(self.n_joined).cast("bigint").alias("n_joined"),
        )


def time_queries(
    load_tables: Callable[[], tuple[DataFrame, DataFrame]], drop_null_keys: bool = False
) -> WorkloadResult:
    """Time the six queries sequentially on the trips and zones returned by ``load_tables``.

    Nothing is cached, so each duration includes that query's own scan. The formula is summed
    because Spark would optimize the expression away if the rows were only counted.
    """
    durations: dict[str, float] = {}

    @contextmanager
    def timed(operation: str) -> Iterator[None]:
        start_time = time.perf_counter()
        yield
        durations[operation] = time.perf_counter() - start_time
        log.info("%s: %.3f s", operation, durations[operation])

    with timed(READ_STEP):
        trips, zones = load_tables()
        n_rows = trips.count()
    with timed(COUNT_STEP):
        n_non_null = dict(non_null_counts(trips).collect())
    with timed(FORMULA_STEP):
        (formula_sum,) = trips.agg(F.sum(fare_formula())).first()
    with timed(STDDEV_STEP):
        (stddev,) = trips.agg(sample_stddev(DISTANCE)).first()
    with timed(GROUP_MEAN_STEP):
        means = materialize(compute_group_mean(trips, drop_null_keys=drop_null_keys))
    with timed(JOIN_STEP):
        (n_joined,) = join_count(trips, zones).first()
    return WorkloadResult(
        n_rows, n_non_null, formula_sum, stddev, means, n_joined, durations
    )


def run_workload(
    spark: SparkSession,
    trips_path: str,
    lookup_path: str,
    report_path: str,
    drop_null_keys: bool = False,
) -> WorkloadResult:
    """Time the six queries on Parquet trips and a CSV lookup, and write the timing report."""
    files.require_no_overlap(spark, report_path, trips_path, lookup_path)
    result = time_queries(
        lambda: (read_table(spark, trips_path), read_lookup(spark, lookup_path)),
        drop_null_keys,
    )
    write_report(result.timings(), report_path)
    return result


def build_scaling_report(
    table: MonthlyTable, zones: DataFrame, factor: int = 4
) -> DataFrame:
    """Time the six queries on the first 1, ``factor``, ``factor**2``, ... and all files of a table.

    Each row includes two regression slopes fitted across all runs of its operation.
    ``seconds_per_million_rows`` is the marginal cost of more data, excluding fixed overhead.
    ``growth_exponent`` is 1 for linear scaling and near 0 when fixed overhead dominates.
    """
    names = sorted(name for (name,) in table.loaded_files().distinct().collect())
    sizes = sorted(
        {min(factor**power, len(names)) for power in range(len(names).bit_length() + 1)}
    )

    def run_benchmark(n_files: int) -> WorkloadResult:
        file_filter = col(SOURCE_FILE) <= names[n_files - 1]
        return time_queries(lambda: (table.read().filter(file_filter), zones))

    # The first run is a warm-up that absorbs query compilation time; its repeat overwrites it.
    runs = {n_files: run_benchmark(n_files) for n_files in [1, *sizes]} if names else {}
    rows = [
        {
            "operation": operation,
            "n_files": n_files,
            "last_file": names[n_files - 1],
            "n_rows": result.n_rows,
            "duration": duration,
        }
        for n_files, result in runs.items()
        for operation, duration in result.durations.items()
    ]
    schema = "operation string, n_files int, last_file string, n_rows bigint, duration double"
    n_rows = col("n_rows")
    duration = col("duration")
    window = Window.partitionBy("operation")
    return create_report_table(zones.sparkSession, rows, schema).withColumns(
        {
            "rows_per_second": n_rows / duration,
            "seconds_per_million_rows": regr_slope(duration, n_rows / 1e6).over(window),
            "growth_exponent": regr_slope(F.log(duration), F.log(n_rows)).over(window),
        }
    )
