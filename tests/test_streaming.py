import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fareloom.models.regressor import GBTConfig
from fareloom.queries import streams
from fareloom.sources.tables import load_table, read_table
from fareloom.streaming import jobs, sinks
from fareloom.streaming.sinks import Output, upsert_batch
from fareloom.streaming.sources import read_stream, read_streams
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.samples import (
    LEGACY_SCHEMA,
    TRIPS_SCHEMA,
    df_from_rows,
    df_from_columns,
    make_clean_trips,
    write_parquet,
)

MATCHING_TRIPS_SQL = (
    "SELECT * FROM trips WHERE source_file SIMILAR TO 'yellow[^/]*[.]parquet'"
)

REFERENCE_SQL_BY_JOB = {
    "consolidate": MATCHING_TRIPS_SQL,
    "clean_and_enrich": streams.STREAM_CLEAN_ENRICH_SQL,
    "mean_fares": streams.STREAM_MEAN_FARE_SQL,
    "workload_totals": streams.STREAM_WORKLOAD_TOTALS_SQL,
    "hourly_zone_fares": streams.STREAM_HOURLY_ZONE_FARES_SQL,
    "daily_errors": streams.STREAM_ERROR_MONITOR_SQL,
}


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure("spark.sql.shuffle.partitions", "2")


def backdate_file(path, days=30):
    """Backdate a file's modification time to simulate an older file being moved in."""
    mtime = time.time() - days * 86400
    os.utime(path, (mtime, mtime))


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_sql_after_late_file_restart_and_batch_replay(
    spark, odd_data, tmp_path, job
):
    trips = pq.read_table(f"{odd_data}/trips.parquet").to_pylist()
    needs_zones = job in ("clean_and_enrich", "workload_totals")
    zone_args = [load_table(spark, odd_data, "zones")] if needs_zones else []

    def run_job():
        stream_df = read_stream(spark, str(tmp_path / "in"))
        return getattr(jobs, job)(
            stream_df, *zone_args, Output(str(tmp_path / "out"))
        ).finish()

    write_parquet(tmp_path / "in" / "first.parquet", trips[:850])
    run_job()
    backdate_file(write_parquet(tmp_path / "in" / "late.parquet", trips[850:]))
    run_job()
    # Delete the second batch's commit log entry to simulate a crash between write and commit.
    for commit_file in (tmp_path / "out" / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    assert_matches_sql(run_job(), REFERENCE_SQL_BY_JOB[job], odd_data)


def test_upsert_retry_preserves_unchanged_rows_after_failed_overwrite(
    spark, tmp_path, monkeypatch
):
    output = Output(str(tmp_path))
    initial_df = df_from_columns(
        spark, key=[1, None, 3], total=[10, 20, 30], period=["a", "a", "b"]
    )
    updates_df = df_from_columns(
        spark, key=[None, 4], total=[21, 40], period=["a", "a"]
    )
    upsert_batch(initial_df, 0, ["key"], output)
    untouched_files = sorted((tmp_path / "table" / "period=b").iterdir())

    def clear_partition_and_fail(*_):
        for part_file in (tmp_path / "table" / "period=a").iterdir():
            part_file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sinks, "replace_partitions", clear_partition_and_fail)
        upsert_batch(updates_df, 1, ["key"], output)
    upsert_batch(updates_df, 1, ["key"], output)

    expected = [(1, 10, "a"), (None, 21, "a"), (3, 30, "b"), (4, 40, "a")]
    assert_same_rows(read_table(spark, output.table), expected)
    assert sorted((tmp_path / "table" / "period=b").iterdir()) == untouched_files


def test_running_job_publishes_new_files_and_handles_empty_updates(spark, tmp_path):
    undated_trips = [trip | {"pickup_ts": None} for trip in make_clean_trips(2)]
    write_parquet(tmp_path / "in" / "0.parquet", undated_trips)
    stream_df = read_stream(spark, str(tmp_path / "in"))
    table = jobs.hourly_zone_fares(
        stream_df, Output(str(tmp_path / "out"), every="200 milliseconds")
    )
    try:
        for i, (trips, expected_total) in enumerate(
            [(make_clean_trips(5), 5), (undated_trips, 5)], start=1
        ):
            table.query.processAllAvailable()
            # Files must appear atomically, so write under a name that Spark ignores, then rename.
            write_parquet(tmp_path / "in" / "_landing", trips)
            (tmp_path / "in" / "_landing").rename(tmp_path / "in" / f"{i}.parquet")
            table.query.processAllAvailable()
            assert (
                sum(n for (n,) in to_tuples(table.read().select("n_trips")))
                == expected_total
            )
    finally:
        table.query.stop()


def test_scoring_reuses_initial_model_after_restart(spark, tmp_path):
    base_trip = make_clean_trips(1)[0]
    training_trips = make_clean_trips(200)
    for i in range(2):
        new_trips = [
            base_trip | {"trip_id": i},
            base_trip | {"trip_id": 9, "fare_amount": None},
        ]
        backdate_file(
            write_parquet(tmp_path / "in" / f"{i}.parquet", new_trips), 30 * i
        )
        stream_df = read_stream(spark, str(tmp_path / "in"))
        output = Output(str(tmp_path / "out"))
        scoring_job = jobs.score_fares(
            stream_df, df_from_rows(spark, training_trips), output, GBTConfig(n_trees=1)
        )
        scored_df = scoring_job.finish()
        training_trips = [trip | {"fare_amount": 500.0} for trip in training_trips]
    first_row, second_row = sorted(to_tuples(scored_df))
    assert (first_row[0], second_row[0]) == (0, 1)
    assert (
        first_row[2] == second_row[2] == pytest.approx(base_trip["fare_amount"], abs=4)
    )


def test_consolidate_unions_two_schemas_and_records_source_file(spark, tmp_path):
    old_schema = LEGACY_SCHEMA.remove(0)
    new_schema = TRIPS_SCHEMA.remove(1)
    write_parquet(
        tmp_path / "old" / "yellow a+b.parquet", make_clean_trips(2), old_schema
    )
    write_parquet(tmp_path / "old" / "green.parquet", make_clean_trips(4), old_schema)
    file_path = write_parquet(
        tmp_path / "yellow,{1}.parquet", make_clean_trips(3), new_schema
    )
    stream_df = read_streams(spark, [str(tmp_path / "old"), file_path])
    consolidated_df = jobs.consolidate(
        stream_df, Output(str(tmp_path / "out"))
    ).finish()
    counts = dict(to_tuples(consolidated_df.groupBy("source_file").count()))
    assert counts == {"yellow a+b.parquet": 2, "yellow,{1}.parquet": 3}


def test_mean_fares_limits_state_partitions_without_changing_session_conf(
    spark, configure, monkeypatch, tmp_path
):
    configure("spark.sql.shuffle.partitions", "5000")
    stream_df = read_stream(
        spark, write_parquet(tmp_path / "trips.parquet", make_clean_trips(5))
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            spark.conf, "set", lambda *setting: pytest.fail(f"the job set {setting}")
        )
        table = jobs.mean_fares(stream_df, Output(str(tmp_path / "out")))
    table.finish()
    assert table.query.lastProgress.stateOperators[0].numShufflePartitions == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_landing_schema_ignores_non_matching_files_and_adds_new_columns(
    spark, tmp_path
):
    landing_dir = tmp_path / "in"
    base_schema = TRIPS_SCHEMA.remove(1)
    narrow_schema = pa.schema(
        [TRIPS_SCHEMA.field("trip_id"), TRIPS_SCHEMA.field("fare_amount")]
    )
    write_parquet(landing_dir / "green_1.parquet", make_clean_trips(4), narrow_schema)
    write_parquet(landing_dir / "yellow_1.parquet", make_clean_trips(3), base_schema)
    # Deliberately truncate the file to simulate an incomplete copy.
    (landing_dir / "yellow_1.parquet.tmp").write_bytes(
        (landing_dir / "yellow_1.parquet").read_bytes()[:99]
    )

    def run_job():
        return jobs.consolidate_landing(
            spark, [str(landing_dir)], Output(str(tmp_path / "out"))
        )

    assert_same_rows(
        run_job().select(base_schema.names),
        df_from_rows(spark, make_clean_trips(3), base_schema),
    )
    evolved_schema = base_schema.append(pa.field("new_fee", pa.float64()))
    write_parquet(
        landing_dir / "yellow_2.parquet" / "a.parquet",
        [{"new_fee": 2.5}],
        evolved_schema,
    )
    expected = [("yellow_1.parquet", None)] * 3 + [("yellow_2.parquet", 2.5)]
    assert_same_rows(run_job().select("source_file", "new_fee"), expected)


def test_running_consolidation_handles_schema_evolution(spark, tmp_path, monkeypatch):
    output = Output(str(tmp_path / "out"), every="2 minutes")
    sleep_calls = []
    write_parquet(
        tmp_path / "in" / "yellow_1.parquet", [{"a": 1}], pa.schema({"a": pa.int64()})
    )

    def fake_sleep(seconds):
        if sleep_calls:
            raise InterruptedError
        sleep_calls.append(seconds)
        pq.write_table(pa.table({"b": [2]}), tmp_path / "in" / "yellow_2.parquet")

    monkeypatch.setattr(jobs, "sleep", fake_sleep)
    with pytest.raises(InterruptedError):
        jobs.consolidate_landing(spark, [str(tmp_path / "in")], output)
    stored_df = spark.read.parquet(output.table, mergeSchema=True)
    assert_same_rows(stored_df.select("a", "b"), [(1, None), (None, 2)])
    assert sleep_calls == [120]


def test_failed_batch_preserves_published_totals(spark, tmp_path):
    output = Output(str(tmp_path / "out"))

    def run_job(file_name, fare):
        write_parquet(tmp_path / "in" / file_name, [{"fare_amount": fare}])
        totals_df = read_stream(spark, str(tmp_path / "in")).agg(
            F.sum(1 / col("fare_amount"))
        )
        sinks.publish_totals(totals_df.toDF("total"), output).finish()

    run_job("fine.parquet", 4.0)
    with pytest.raises(StreamingQueryException):
        run_job("zero.parquet", 0.0)
    assert to_tuples(read_table(spark, output.table).select("total")) == [(0.25,)]
