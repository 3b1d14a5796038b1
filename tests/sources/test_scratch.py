import pytest

from deskwatch.sources.files import Location
from deskwatch.sources.scratch import (
    CHECKPOINT_SETTING,
    LoopState,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tests.support.compare import collect_column


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert collect_column(materialized_df, "id") == [0, 1, 2]
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_dir = create_scratch_folder(spark, "outside")
    with scratch_scope():
        outer_dir = create_scratch_folder(spark, "outer")
        with scratch_scope():
            inner_dir = create_scratch_folder(spark, "inner")
        assert (outer_dir.exists(), inner_dir.exists()) == (True, False)
    assert (unscoped_dir.exists(), outer_dir.exists()) == (True, False)


def test_create_scratch_folder_raises_on_cluster_without_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(spark, "anything")


def test_loop_state_retains_only_latest_checkpoint(spark):
    loop_state = LoopState()
    first_df, count = loop_state.advance(spark.range(3))
    second_df, total = loop_state.advance(first_df.filter("id > 0"), first_df["id"] * 2)
    assert (count, total, collect_column(second_df, "id")) == (3, 6, [1, 2])
    assert not any(Location(spark, path).exists() for path in first_df.inputFiles())
