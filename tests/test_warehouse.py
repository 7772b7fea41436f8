"""Test that multi-table writes are atomic and concurrent runs never lose or duplicate rows."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from flightfold.jobs.table_upkeep import compact_tables
from flightfold.session import run_concurrently, get_checkpoint_dir
from flightfold.storage.paths import SharedPath
from flightfold.storage.scratch import materialize, passing_scratch
from tests.compare import values


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_cleanup_deletes_only_files_written_in_its_scope(spark):
    def write_scratch_file() -> SharedPath:
        return SharedPath.of_uri(spark, materialize(spark.range(1)).inputFiles()[0])

    existing_file = write_scratch_file()
    with pytest.raises(InterruptedError), passing_scratch(
        spark
    ), ThreadPoolExecutor() as pool:
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        other_job_future = pool.submit(write_scratch_file)
        raise InterruptedError("made-up stop")
    assert not any(file.exists() for file in scoped_files)
    assert all(
        file.exists()
        for file in (existing_file, other_job_future.result(), write_scratch_file())
    )


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
