"""The progress log: committed steps survive a new log object, a step recorded twice
keeps its first result, and nothing is deleted."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from quarry.session import shared_root
from quarry.sources.progress import ProgressLog


def test_steps_values_and_tables_survive_a_restart(spark, tmp_path):
    log = ProgressLog(spark, str(tmp_path / "log"))
    assert log.steps() == [] and not log.has("a")
    log.record_value("a", {"x": 1})
    log.record_value("b", [1, 2], background=True)
    table = log.record("c", spark.range(5))
    log.flush()
    assert sorted(r["id"] for r in table.collect()) == [0, 1, 2, 3, 4]

    again = ProgressLog(spark, str(tmp_path / "log"))
    assert again.steps() == ["a", "b", "c"]
    assert again.value("a") == {"x": 1} and again.value("b") == [1, 2]
    assert again.load("c").count() == 5 and again.load("a") is None and again.value("zzz") is None


def test_a_step_recorded_twice_keeps_one_result(spark, tmp_path):
    first = ProgressLog(spark, str(tmp_path / "log"))
    second = ProgressLog(spark, str(tmp_path / "log"))
    first.record_value("s", 1)
    second.record_value("s", 1)
    assert ProgressLog(spark, str(tmp_path / "log")).value("s") == 1
    assert len(list((tmp_path / "log" / "commits").iterdir())) == 2


def test_output_folder_must_be_shared_by_executors():
    def session(master, **conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: conf.get(key, default)), sparkContext=context)

    local, shared = {"spark.sql.warehouse.dir": "file:/w"}, {"spark.sql.warehouse.dir": "hdfs://n/w"}
    assert shared_root(session("local[8]", **local)) == "file:/w"
    assert shared_root(session("yarn", **shared)) == "hdfs://n/w"
    assert shared_root(session("yarn", **local, **{"quarry.output.dir": "/mnt/all"})) == "/mnt/all"
    with pytest.raises(ValueError, match="local to each machine"):
        shared_root(session("yarn", **local))
