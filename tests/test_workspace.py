import subprocess
import sys
from pathlib import Path
from unittest.mock import Mock

import pytest

from fareloom.concurrency import map_concurrently
from fareloom.sources import files
from fareloom.workspace import (
    materialize,
    create_scratch_folder,
    shared_folder,
    short_lived_scratch,
)


def make_cluster_session(settings):
    session = Mock(conf=settings)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_session_uses_configured_checkpoint_dir():
    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))


def test_local_session_deletes_shared_folder_on_exit(monkeypatch, tmp_path):
    monkeypatch.setenv("SPARK_CONF_DIR", str(tmp_path))
    script = (
        "from fareloom import session, workspace\n"
        "spark = session.build_session(settings={'spark.master': 'local'})\n"
        "print(workspace.shared_folder(spark))"
    )
    command = [sys.executable, "-c", script]
    # The JVM shares the stdout pipe, so check_output also waits for the JVM to exit.
    stdout = subprocess.check_output(
        command, cwd=Path(__file__).parents[1], text=True, timeout=120
    )
    assert "fareloom-" in stdout
    assert not Path(stdout.splitlines()[-1]).exists()


def test_scratch_folders_are_unique_empty_and_under_shared_folder(spark):
    first_dir = create_scratch_folder(spark, "test")
    second_dir = create_scratch_folder(spark, "test")
    assert first_dir != second_dir
    assert files.is_within(spark, first_dir, shared_folder(spark))
    assert files.list_names(spark, first_dir) == []


def test_short_lived_scratch_deletes_only_folders_created_in_context(spark):
    before_dir = create_scratch_folder(spark, "before")
    with short_lived_scratch(spark):
        scoped_dir = create_scratch_folder(spark, "within")
        assert files.exists(spark, scoped_dir)
    after_dir = create_scratch_folder(spark, "after")
    assert [
        files.exists(spark, path) for path in (before_dir, scoped_dir, after_dir)
    ] == [True, False, True]


def test_materialize_writes_reliable_checkpoint(spark):
    shared_folder(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_paths = set(checkpoint_dir.iterdir())
    df = materialize(spark.range(3))
    assert set(checkpoint_dir.iterdir()) - existing_paths
    assert df.count() == 3


def test_map_concurrently_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "test")
    results = map_concurrently(
        spark, lambda n: (n, sc.getLocalProperty("owner")), range(40)
    )
    assert results == [(n, "test") for n in range(40)]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])
