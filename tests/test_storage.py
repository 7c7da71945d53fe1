"""Tests for the storage of intermediate results."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from wayline import storage


def test_materialize_writes_to_session_shared_folder(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure(storage.SHARED_FOLDER_SETTING, str(tmp_path))
    materialized_df = storage.materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_has_no_local_fallback_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_checkpoint_truncates_lineage(spark, tmp_path):
    checkpointed_df = storage.checkpoint(
        storage.write_table(spark.range(5), str(tmp_path), "numbers")
    )
    storage.write_table(spark.range(2), str(tmp_path), "numbers")
    assert checkpointed_df.count() == 5


def test_replace_table_writes_success_marker_even_when_disabled(
    spark, configure, tmp_path
):
    configure("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    spark.range(1).write.parquet(f"{tmp_path}/plain")
    storage.replace_table(spark.range(1), f"{tmp_path}/marked")
    assert [
        storage.is_complete_table(spark, f"{tmp_path}/{name}")
        for name in ("plain", "marked")
    ] == [False, True]
