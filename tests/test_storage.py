"""Test write-once tables and their default storage location."""

from types import SimpleNamespace

import pytest

from flamewatch.operators.concurrency import map_concurrently
from flamewatch.sources.storage import Folder, materialize, shared_root
from flamewatch.sources.tables import collect_at_most


def test_stored_table_is_not_rebuilt(spark, folder):
    table = folder / "numbers"
    assert table.store(spark.range(3)).count() == 3
    assert table.store(spark.range(5)).count() == 3
    assert table.store(lambda: pytest.fail("the table is complete")).count() == 3


def test_incomplete_table_is_quarantined_and_rebuilt(spark, folder, tmp_path):
    table = folder / "numbers"
    table.write(spark.range(3))
    (tmp_path / "numbers" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.store(spark.range(5)).count() == 5
    assert list(tmp_path.glob("_unfinished-*/*.parquet"))


def test_folder_rejects_rerun_with_conflicting_settings(folder):
    folder.claim(data="here", depth=2).claim(data="here").claim(job="other setting")
    with pytest.raises(ValueError, match="another 'depth'"):
        folder.claim(data="here", depth=3)


def test_temp_files_are_deleted_after_result_is_stored(spark, folder):
    existing_df = materialize(spark.range(2), "kept")
    temp_files = []

    def build():
        df1, df2 = map_concurrently(
            spark, lambda n: materialize(spark.range(n), "scratch"), (3, 4)
        ).values()
        temp_files.extend(df1.inputFiles() + df2.inputFiles())
        return existing_df.union(df1).union(df2)

    assert (folder / "result").store(build).count() == 9
    assert temp_files and not any(Folder(spark, file).exists() for file in temp_files)
    assert existing_df.count() == 2


def test_fresh_folders_have_unique_paths_under_shared_root(spark):
    first = Folder.fresh(spark, "job")
    second = Folder.fresh(spark, "job")
    assert first.path != second.path
    assert first.path.startswith(shared_root(spark))


def test_shared_root_requires_checkpoint_dir_on_cluster():
    yarn_sc = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda root: None
    )
    assert (
        shared_root(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "hdfs:///x"}, sparkContext=yarn_sc
            )
        )
        == "hdfs:///x"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=yarn_sc))


def test_collect_at_most_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 2 models"):
        collect_at_most(spark.range(3), 2, "models")
