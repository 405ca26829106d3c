"""Tests for the physical plan properties that determine query performance on large tables."""

import re

import pytest

from fareloom.operators import lookup
from fareloom.operators.lookup import MAX_BROADCAST_ROWS, broadcast_if_small
from fareloom.queries.catalog import all_queries
from fareloom.sources.monthly_table import MonthlyTable
from tests.samples import df_from_columns

# Expected (trip table scans, shuffles) for each query.
PLAN_BUDGETS = {
    "clean_trips": (1, 0),
    "fare_formula": (1, 0),
    "assemble_features": (1, 0),
    "join_pickup_zones": (1, 0),
    "split_exact": (1, 0),
    "split_stratified": (1, 0),
    "table_profile": (1, 1),
    "regression_metrics": (1, 1),
    "band_metrics": (1, 1),
    "band_confusion": (1, 1),
    "feature_fare_correlations": (1, 1),
    "zone_join_coverage": (1, 1),
    "worst_predictions": (1, 1),
    "borough_summary": (1, 2),
    "borough_flows": (1, 2),
    "cumulative_monthly_stats": (1, 2),
    "monthly_workload_results": (1, 2),
    "approx_distinct_profile": (1, 2),
    "approx_fare_quantiles": (1, 4),
    "approx_feature_bins": (1, 4),
}


@pytest.fixture
def explain(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan_of(spark, small_data, explain):
    return lambda name: explain(all_queries()[name](spark, small_data))


def steps(plan):
    """Return the plan's operator names, with each operator listed after its inputs."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_queries_match_scan_and_shuffle_budgets_and_avoid_slow_operators(plan_of, name):
    plan = plan_of(name)
    scans = re.findall(r"trips\w*\.parquet]", plan)
    assert (len(scans), steps(plan).count("Exchange")) == PLAN_BUDGETS[name]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SortAggregate", plan)


def test_keyless_split_scans_and_shuffles_once_without_skew(spark, small_data):
    split_df = all_queries()["split_keyless"](spark, small_data)
    split_df.collect()
    final_plan = (
        split_df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
    )
    assert final_plan.count("FileScan") == final_plan.count("Exchange") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SortAggregate", final_plan)


def test_cleaning_filters_are_pushed_down_and_unused_columns_pruned(plan_of):
    plan = plan_of("borough_summary")
    for name in ("fare_amount", "trip_distance", "passenger_count"):
        assert f"GreaterThan({name},0" in plan
    assert "tip_amount" not in plan


def test_trips_are_aggregated_before_lookup_join(plan_of):
    for name in ("borough_summary", "borough_flows", "fare_band_mix", "join_count"):
        operators = steps(plan_of(name))
        assert operators.index("HashAggregate") < operators.index("BroadcastHashJoin")


def test_worst_predictions_applies_window_group_limit_before_shuffle(plan_of):
    operators = steps(plan_of("worst_predictions"))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize("join", [lookup.join_lookup, lookup.with_match_count])
def test_large_lookup_uses_shuffle_join_with_skew_handling(
    spark, configure, monkeypatch, explain, join
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", "1000")
    configure("spark.sql.shuffle.partitions", "64")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    trips = spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 7, id) AS pulocationid"
    )
    joined_df = join(trips, spark.range(30_000).toDF("locationid"))
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in explain(joined_df)


def test_derived_table_is_broadcast_only_within_row_limit(spark, configure, explain):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    for n_rows, expected in (
        (MAX_BROADCAST_ROWS, True),
        (MAX_BROADCAST_ROWS + 1, False),
    ):
        plan = explain(
            spark.range(10).join(broadcast_if_small(spark.range(10), n_rows), "id")
        )
        assert ("Broadcast" in plan) == expected


def test_filter_by_keys_avoids_shuffle_above_listed_key_limit(
    spark, configure, explain
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    n_keys = lookup.MAX_LISTED_KEYS + 1
    filtered_df = lookup.filter_by_keys(spark.range(5000), spark.range(n_keys))
    assert not {"Exchange", "Sort"} & set(steps(explain(filtered_df)))
    assert filtered_df.count() == n_keys


def test_source_file_filter_prunes_partitions(spark, tmp_path, explain):
    table = MonthlyTable(spark, str(tmp_path))
    table.replace_files(df_from_columns(spark, source_file=["jan", "feb"], fare=[1, 2]))
    assert re.search(
        "PartitionFilters: .*jan", explain(table.read().filter("source_file = 'jan'"))
    )
