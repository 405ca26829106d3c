"""Tests that partitioned writes do not buffer all of a task's rows in memory."""

import pyarrow.parquet as pq
import pytest

from fareloom.queries.catalog import all_queries, get_reference_sql
from fareloom.sources.tables import (
    read_table,
    repartition_for_write,
    replace_partitions,
    write_table,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.task_memory import (
    COALESCE_PARTITIONS_KEY,
    write_interleaved_months,
    write_interleaved_years,
    measure_peak_write_memory,
)

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture(autouse=True)
def session_made_elsewhere(configure):
    configure(MAX_CONCURRENT_WRITERS_KEY, "0")


def test_partitioned_write_avoids_sort_and_preserves_session_config(spark, tmp_path):
    df = spark.range(0, 1200, 1, 2).selectExpr("id", "id % 12 AS month")
    stored_df, peak_memory = measure_peak_write_memory(
        spark,
        tmp_path / "log",
        lambda: write_table(df, str(tmp_path / "rows"), ["month"]),
    )
    assert peak_memory == 0
    assert_same_rows(stored_df, df)
    assert stored_df.sparkSession is spark
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"


def test_partitioned_write_uses_small_row_groups(spark, tmp_path):
    df = spark.range(0, 300_000, 1, 1).selectExpr(
        "sha2(string(id), 512) AS note", "1 AS month"
    )
    replace_partitions(df, str(tmp_path), ["month"])
    (part_file,) = tmp_path.glob("month=1/*.parquet")
    assert pq.read_metadata(part_file).num_row_groups > 1


def test_no_rows_are_lost_when_partitions_exceed_writer_limit(spark, tmp_path):
    df = spark.range(0, 500, 1, 1).selectExpr("id", "id % 100 AS month")
    replace_partitions(df, str(tmp_path), ["month"])
    assert_same_rows(read_table(spark, str(tmp_path), df.schema), df)


def test_scaling_report_writes_months_without_a_sort(spark, tmp_path):
    query = all_queries()["workload_scaling_report"]
    data_dir = write_interleaved_months(tmp_path / "data")
    report, peak_memory = measure_peak_write_memory(
        spark, tmp_path / "log", lambda: query(spark, data_dir)
    )
    assert peak_memory == 0
    assert {row.n_files: row.n_rows for row in report.collect()} == {
        1: 20,
        4: 80,
        16: 440,
        24: 840,
    }


def test_missing_months_are_appended_without_a_sort(spark, tmp_path):
    query = all_queries()["append_missing_months"]
    data_dir = write_interleaved_months(tmp_path / "data")
    result, peak_memory = measure_peak_write_memory(
        spark, tmp_path / "log", lambda: query(spark, data_dir)
    )
    assert peak_memory == 0
    assert_matches_sql(result, get_reference_sql(query), data_dir)


def test_reissued_months_are_replaced_without_a_sort(spark, tmp_path):
    query = all_queries()["replace_reissued_months"]
    data_dir = write_interleaved_months(tmp_path / "data")
    result, peak_memory = measure_peak_write_memory(
        spark, tmp_path / "log", lambda: query(spark, data_dir)
    )
    assert peak_memory == 0
    assert_matches_sql(result, get_reference_sql(query), data_dir)


@pytest.mark.parametrize("month", ["id % 31", "id DIV 10"])
def test_repartition_is_skipped_when_each_task_is_within_writer_limit(spark, month):
    df = spark.range(0, 1000, 1, 4).selectExpr("id", f"{month} AS month")
    assert repartition_for_write(df, ["month"]) is df


def test_repartition_preserves_rows_and_splits_skewed_partition(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    month_expr = "if(id % 3 = 0, nullif(id % 32, 31), 0) AS month"
    df = spark.range(0, 24_000, 1, 4).selectExpr("id DIV 2 AS ride", month_expr)
    stored_df = write_table(
        repartition_for_write(df, ["month"]), str(tmp_path), ["month"]
    )
    assert_same_rows(stored_df, df)
    file_counts = {
        folder.name: len(list(folder.glob("part-*")))
        for folder in tmp_path.glob("month=*")
    }
    assert file_counts["month=0"] > 1
    assert min(file_counts.values()) == 1


def test_years_of_interleaved_months_are_appended_without_a_sort(
    spark, configure, tmp_path
):
    configure(COALESCE_PARTITIONS_KEY, "false")
    query = all_queries()["append_missing_months"]
    data_dir = write_interleaved_years(tmp_path / "data")
    result, peak_memory = measure_peak_write_memory(
        spark, tmp_path / "log", lambda: query(spark, data_dir)
    )
    assert peak_memory == 0
    assert_matches_sql(result, get_reference_sql(query), data_dir)


def test_years_of_interleaved_months_are_replaced_without_a_sort(
    spark, configure, tmp_path
):
    configure(COALESCE_PARTITIONS_KEY, "false")
    query = all_queries()["replace_reissued_months"]
    data_dir = write_interleaved_years(tmp_path / "data")
    result, peak_memory = measure_peak_write_memory(
        spark, tmp_path / "log", lambda: query(spark, data_dir)
    )
    assert peak_memory == 0
    assert_matches_sql(result, get_reference_sql(query), data_dir)
