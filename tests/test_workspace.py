from types import SimpleNamespace

import pytest

from materia.workspace import run_concurrently, new_run_folder, get_scratch_root


def test_run_folders_are_unique_and_under_checkpoint_dir(spark):
    first = new_run_folder(spark, "job")
    second = new_run_folder(spark, "job")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_root_falls_back_to_warehouse_without_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:/dw/"}, sparkContext=context
    )
    assert get_scratch_root(session) == "hdfs:/dw/materia-scratch"


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
