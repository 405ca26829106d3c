import pyarrow.parquet as pq
import pytest

from fareloom.cli import main
from fareloom.queries.catalog import all_queries
from tests.compare import read_report
from tests.samples import (
    MONTHLY_FILES,
    EDGE_CASE_LINES,
    make_clean_trips,
    write_parquet,
)

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(command, **options):
    main([command, *(f"--{name}={value}" for name, value in options.items())])


def test_list_prints_one_line_description_per_query(capsys):
    run_cli("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_prints_and_writes_results(small_data, tmp_path, capsys):
    run_cli("query", name="borough_summary", data=small_data, output=tmp_path / "out")
    assert "mean_fare" in capsys.readouterr().out
    assert pq.read_table(tmp_path / "out").num_rows > 0


def test_evaluate_writes_report_and_predictions_for_selected_model(tmp_path, capsys):
    trips_path = write_parquet(tmp_path / "trips.parquet", make_clean_trips(100))
    run_cli("evaluate", trips=trips_path, output=tmp_path / "out", model="band-l2")
    assert "predicted_band" in capsys.readouterr().out
    (report,) = read_report(tmp_path / "out" / "report")
    predictions = pq.read_table(tmp_path / "out" / "predictions" / report["model"])
    assert predictions.num_rows == int(report["n_test"]) == 20


def test_deliver_appends_new_files_and_replaces_reissues_on_request(tmp_path, capsys):
    write_parquet(tmp_path / "in" / MONTHLY_FILES[0], make_clean_trips(3))
    run_cli("deliver", landing=tmp_path / "in", table=tmp_path / "table")
    assert "appended" in capsys.readouterr().out
    run_cli(
        "deliver", landing=tmp_path / "in", table=tmp_path / "table", reissues="replace"
    )
    assert "replaced" in capsys.readouterr().out


def test_stream_is_enriched_from_csv_lookup(tmp_path, lookup_csv, capsys):
    write_parquet(tmp_path / "in" / "trips.parquet", make_clean_trips(10))
    run_cli(
        "stream",
        job="enrich",
        sources=tmp_path / "in",
        lookup=lookup_csv,
        output=tmp_path / "out",
    )
    assert "Quay" in capsys.readouterr().out


def test_export_rejects_output_path_overlapping_input(tmp_path, capsys):
    trips_path = write_parquet(tmp_path / "trips.parquet", make_clean_trips(3))
    with pytest.raises(SystemExit) as exc_info:
        run_cli("export", trips=trips_path, output=tmp_path)
    assert exc_info.value.code == 1
    assert "must not overlap" in capsys.readouterr().err
    assert pq.read_table(trips_path).num_rows == 3


def test_workload_fails_on_invalid_lookup_and_succeeds_after_validation(
    tmp_path, capsys
):
    trips_path = write_parquet(tmp_path / "trips.parquet", make_clean_trips(3))
    invalid_lookup_path = tmp_path / "faulty.csv"
    invalid_lookup_path.write_text("\n".join(EDGE_CASE_LINES))
    with pytest.raises(SystemExit):
        run_cli(
            "workload",
            trips=trips_path,
            lookup=invalid_lookup_path,
            report=tmp_path / "report",
        )
    assert "fareloom: [CAST_INVALID_INPUT]" in capsys.readouterr().err
    run_cli(
        "check-lookup",
        lookup=invalid_lookup_path,
        output=tmp_path / "zones",
        rejects=tmp_path / "rejects",
    )
    run_cli(
        "workload",
        trips=trips_path,
        lookup=tmp_path / "zones",
        report=tmp_path / "report",
    )
    assert "Join & Count" in capsys.readouterr().out
