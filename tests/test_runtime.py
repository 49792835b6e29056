from pathlib import Path
from unittest.mock import Mock

import pytest

from touchline import runtime
from touchline.sources.files import Folder
from touchline.sources.jdbc import Database


def make_session_without_shared_dir(master):
    session = Mock()
    session.sparkContext.master = master
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    return session


@pytest.mark.parametrize(
    "needs_one_machine", [runtime.shared_folder, Database.embedded]
)
def test_cluster_session_rejects_local_fallback(needs_one_machine):
    with pytest.raises(RuntimeError, match="all executors can reach"):
        needs_one_machine(make_session_without_shared_dir("yarn"))


def test_local_session_falls_back_to_temporary_folder():
    session = make_session_without_shared_dir("local[2]")
    folder = runtime.shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_scratch_folder_uses_shared_storage_and_is_removed_on_failure(spark):
    with pytest.raises(ZeroDivisionError), runtime.scratch_folder(
        spark, "trial"
    ) as scratch_dir:
        assert (
            runtime.materialize_parquet(spark.range(3), f"{scratch_dir}/rows").count()
            / 0
        )
    assert Path(scratch_dir).is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert Path(scratch_dir).parent.exists() and not Path(scratch_dir).exists()


def test_folder_removes_only_entries_it_created(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folder = Folder(spark, str(tmp_path))
    for create in (folder.create_subfolder, folder.create_marker):
        create(create.__name__)
        with pytest.raises(FileExistsError):
            create("theirs")
    folder.remove_own_entries()
    assert [entry.name for entry in tmp_path.iterdir()] == ["theirs"]


def test_failed_job_does_not_cancel_concurrent_job(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
