import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fareloom.plans.consolidation import (
    consolidate,
    build_file_inventory,
    run_consolidated_workload,
)
from fareloom.sources.landing import read_matching_entries
from tests.compare import assert_same_rows, read_report, to_tuples
from tests.samples import (
    LEGACY_SCHEMA,
    MONTHLY_FILES,
    NAN,
    make_clean_trips,
    write_parquet,
)

EDGE_CASE_FILE_NAME = "yellow [é]+%41.parquet"
ROWS = [
    (1.0, 1.0, None, "yellow_1.parquet"),
    (1.0, 1.0, None, "yellow_1.parquet"),
    (2.5, NAN, 3.0, "yellow_2.parquet"),
    (4.0, 0.0, None, "yellow_3.parquet"),
    (5.0, 0.0, None, "yellow_3.parquet"),
    (6.0, 2.0, None, EDGE_CASE_FILE_NAME),
]
COLUMNS = ["passenger_count", "airport_fee", "cordon_fee", "source_file"]


@pytest.fixture
def landing(tmp_path):
    """Create files covering two schemas, a multi-part dataset, special characters and four non-matching paths."""
    landing_dir = tmp_path / "landing [a] b"
    matching_files = {
        "yellow_1.parquet": {"passenger_count": [1, 1], "Airport_fee": [1.0, 1.0]},
        "yellow_2.parquet": {
            "cordon_fee": [3.0],
            "airport_fee": [NAN],
            "passenger_count": [2.5],
        },
        "yellow_3.parquet/a.parquet": {"passenger_count": [4], "Airport_fee": [0.0]},
        "yellow_3.parquet/b.parquet": {"passenger_count": [5], "Airport_fee": [0.0]},
        EDGE_CASE_FILE_NAME: {"passenger_count": [6], "Airport_fee": [2.0]},
    }
    non_matching_files = [
        "green.parquet",
        "Yellow_1.parquet",
        "yellow_1.parquet.tmp",
        "old/yellow_1.parquet",
    ]
    for name, columns in (
        matching_files
        | dict.fromkeys(non_matching_files, {"passenger_count": ["stray"]})
    ).items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), landing_dir / name)
    return landing_dir


def test_files_with_schema_drift_are_unioned_with_one_scan_per_schema(spark, landing):
    trips = read_matching_entries(spark, str(landing))
    assert_same_rows(trips.select(COLUMNS), ROWS)
    assert trips._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 2


def test_rows_can_be_filtered_by_source_file(spark, landing):
    trips = read_matching_entries(spark, str(landing))
    assert_same_rows(
        trips.filter(trips.source_file == EDGE_CASE_FILE_NAME).select(COLUMNS),
        ROWS[-1:],
    )


def test_read_raises_when_no_files_match(spark, landing):
    with pytest.raises(FileNotFoundError, match="blue"):
        read_matching_entries(spark, str(landing), "blue*.parquet")


def test_inventory_lists_each_matching_file(spark, landing):
    assert_same_rows(
        build_file_inventory(spark, str(landing), "yellow_?.parquet"),
        [
            ("yellow_1.parquet", 2, 2.0, 2, 0, 0),
            ("yellow_2.parquet", 1, 2.5, 0, 1, 0),
            ("yellow_3.parquet", 2, 9.0, 2, 0, 0),
        ],
    )


def test_consolidate_is_idempotent(spark, landing):
    for _ in range(2):
        consolidated_df = consolidate(
            spark, str(landing), str(landing / "all_yellow.parquet")
        )
    assert sorted(consolidated_df.columns) == sorted(COLUMNS)
    assert_same_rows(consolidated_df.select(COLUMNS), ROWS)


@pytest.mark.parametrize(
    "output",
    [
        "yellow_all.parquet",
        "yellow_3.parquet/all",
        "old/../yellow_all.parquet/",
        ".",
        "..",
    ],
)
def test_rejects_output_that_would_be_reingested_or_overwrite_input(
    spark, landing, output
):
    paths_before = sorted(landing.rglob("*"))
    with pytest.raises(ValueError):
        consolidate(spark, landing.as_posix(), f"file:{landing}/{output}")
    assert sorted(landing.rglob("*")) == paths_before


def test_workload_runs_on_latest_month_and_full_dataset(spark, tmp_path, lookup_csv):
    write_parquet(
        tmp_path / "in" / MONTHLY_FILES[0], make_clean_trips(30), LEGACY_SCHEMA
    )
    write_parquet(tmp_path / "in" / MONTHLY_FILES[1], make_clean_trips(20, seed=1))
    report = run_consolidated_workload(
        spark,
        str(tmp_path / "in"),
        lookup_csv,
        str(tmp_path / "all"),
        str(tmp_path / "report"),
    )
    assert set(to_tuples(report.select("scope", "n_rows"))) == {
        ("month", 20),
        ("all", 50),
    }
    assert pq.read_table(tmp_path / "all").num_rows == 50
    assert [row["scope"] for row in read_report(tmp_path / "report")] == [
        "month"
    ] * 6 + ["all"] * 6


def test_inventory_includes_empty_files(spark, tmp_path):
    write_parquet(tmp_path / MONTHLY_FILES[0], [{"passenger_count": 2}])
    write_parquet(tmp_path / MONTHLY_FILES[1], [])
    expected = [
        (MONTHLY_FILES[0], 1, 2.0, 0, 0, 0),
        (MONTHLY_FILES[1], 0, None, 0, 0, 0),
    ]
    assert_same_rows(build_file_inventory(spark, str(tmp_path)), expected)
