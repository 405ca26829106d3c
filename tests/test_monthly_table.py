import pytest
from pyspark.errors import PySparkException

from fareloom.plans import fare_summary
from fareloom.sources import monthly_table
from fareloom.sources.monthly_table import MonthlyTable
from fareloom.sources.tables import replace_partitions
from tests.compare import assert_same_rows, to_tuples
from tests.samples import df_from_columns

STORED_ROWS = [("jan", 1), ("jan", 1), ("feb", 2), ("feb", 3)]
DELIVERY_ROWS = [("feb", 20), ("mar", 30), ("mar", 30)]
EXPECTED_RESULTS = {
    "append_missing": (
        [*STORED_ROWS, *DELIVERY_ROWS[1:]],
        {"feb": "skipped", "mar": "appended"},
    ),
    "replace_files": (
        [*STORED_ROWS[:2], *DELIVERY_ROWS],
        {"feb": "replaced", "mar": "added"},
    ),
}


def make_delivery_df(spark, rows):
    source_files, fares = zip(*rows)
    return df_from_columns(spark, source_file=source_files, fare=fares)


@pytest.fixture
def table(spark, tmp_path):
    MonthlyTable(spark, str(tmp_path)).append_missing(
        make_delivery_df(spark, STORED_ROWS)
    )
    return MonthlyTable(spark, str(tmp_path))


@pytest.mark.parametrize("method", EXPECTED_RESULTS)
def test_load_is_idempotent_and_leaves_other_partitions_unchanged(
    spark, table, tmp_path, method
):
    expected_rows, expected_actions = EXPECTED_RESULTS[method]
    january_files = sorted((tmp_path / "rows" / "source_file=jan").iterdir())
    load = getattr(table, method)
    assert dict(to_tuples(load(make_delivery_df(spark, DELIVERY_ROWS)))) == {
        "jan": "kept",
        **expected_actions,
    }
    assert_same_rows(table.read(), expected_rows)
    load(make_delivery_df(spark, DELIVERY_ROWS))
    assert_same_rows(table.read(), expected_rows)
    assert sorted((tmp_path / "rows" / "source_file=jan").iterdir()) == january_files


@pytest.mark.parametrize("method", EXPECTED_RESULTS)
def test_restart_recovers_from_partial_write(
    spark, table, tmp_path, monkeypatch, method
):
    def fail_after_partial_write(rows, location, partition_by):
        replace_partitions(
            rows.filter("source_file = 'mar'").limit(1), location, partition_by
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(monthly_table, "replace_partitions", fail_after_partial_write)
        getattr(table, method)(make_delivery_df(spark, DELIVERY_ROWS))

    restarted_table = MonthlyTable(spark, str(tmp_path))
    getattr(restarted_table, method)(make_delivery_df(spark, DELIVERY_ROWS))
    assert_same_rows(restarted_table.read(), EXPECTED_RESULTS[method][0])


def test_delivery_must_match_table_schema(spark, table):
    with pytest.raises(
        ValueError, match=r"lacks \['fare bigint'\] and brings \['fare double'\]"
    ):
        table.replace_files(make_delivery_df(spark, [("jan", 1.5)]))
    table.append_missing(df_from_columns(spark, FARE=[9], source_file=["apr"]))
    assert_same_rows(table.read(), [*STORED_ROWS, ("apr", 9)])


def test_null_source_file_rejects_entire_delivery(spark, table):
    with pytest.raises(PySparkException, match="has no source_file"):
        table.append_missing(make_delivery_df(spark, [("mar", 1), (None, 2)]))
    assert_same_rows(table.read(), STORED_ROWS)


def test_source_file_names_round_trip(spark, tmp_path):
    rows = [
        (name, 1)
        for name in ("007", "7", "", " a ", "a/b=c:%41*", "é", "É", "2025-01-01")
    ]
    table = MonthlyTable(spark, str(tmp_path))
    table.replace_files(make_delivery_df(spark, rows))
    assert_same_rows(table.read(), rows)


def test_summary_drops_group_missing_from_reissued_file(spark, tmp_path):
    summary = MonthlyTable(spark, str(tmp_path))
    initial = {"source_file": ["jan", "feb", "feb"], "passenger_count": [1, 1, 2]}
    fare_summary.refresh_summary(
        summary, df_from_columns(spark, **initial, fare_amount=[10.0, 50.0, 7.0])
    )
    reissued = {"source_file": ["feb", "feb"], "passenger_count": [1, 1]}
    fare_summary.refresh_summary(
        summary, df_from_columns(spark, **reissued, fare_amount=[20.0, 30.0])
    )
    assert to_tuples(fare_summary.mean_fares(summary.read())) == [
        (1, 2, 3, 3, 60.0, 20.0)
    ]
