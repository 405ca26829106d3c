"""Measure the memory usage of write tasks from the Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tests.samples import make_clean_trips, write_data_dir

FULL_YEAR_FILES = [f"yellow_tripdata_2026-{month:02}.parquet" for month in range(1, 13)]

# Tasks that write fewer rows than this are writing a ledger or a report, not trips.
MIN_TRIPS = 100

# Unless this is disabled, AQE coalesces small test data into one partition after any shuffle.
COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


def write_interleaved_months(data_dir: Path) -> str:
    """Write synthetic trip tables that each interleave rows from twelve source files."""
    earlier_files, later_files = (
        [name.replace("2026", year) for name in FULL_YEAR_FILES]
        for year in ("2024", "2027")
    )
    return write_data_dir(
        data_dir,
        trips=make_clean_trips(600, FULL_YEAR_FILES),
        trips_legacy=make_clean_trips(240, earlier_files),
        trips_incoming=make_clean_trips(360, [*FULL_YEAR_FILES[-3:], *later_files[:9]]),
    )


def write_interleaved_years(data_dir: Path) -> str:
    """Write synthetic trip tables that interleave more source files than a task may keep open."""

    def make_trips_for_years(*years: str) -> list[dict]:
        source_files = [
            name.replace("2026", year) for year in years for name in FULL_YEAR_FILES
        ]
        return make_clean_trips(MIN_TRIPS * len(source_files), source_files)

    return write_data_dir(
        data_dir,
        trips=make_trips_for_years("2024", "2025", "2026"),
        trips_legacy=make_trips_for_years("2021", "2022", "2023"),
        trips_incoming=make_trips_for_years("2026", "2027", "2028", "2029"),
    )


def measure_peak_write_memory(
    spark, log_dir: Path, job: Callable[[], DataFrame]
) -> tuple[DataFrame, int]:
    """Run ``job``; return its result and the peak execution memory (bytes) of any task that wrote trips."""
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        result_df = job()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    write_tasks = [
        task
        for task in task_metrics
        if task["Output Metrics"]["Records Written"] >= MIN_TRIPS
    ]
    return result_df, max(task["Peak On Heap Execution Memory"] for task in write_tasks)
