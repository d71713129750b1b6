"""Tests for scratch storage and scoped session settings."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from martwright import scratch
from martwright.session import default_settings, run_concurrently


def test_scratch_files_use_checkpoint_dir_and_cleanup_preserves_other_entries(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.CHECKPOINT_SETTING, str(tmp_path))
    (tmp_path / "someone-else").mkdir()
    files = scratch.materialize(session.range(5), "numbers").inputFiles()
    assert files and all(
        Path(path.removeprefix("file://")).is_relative_to(tmp_path) for path in files
    )
    scratch.cleanup_scratch_dirs(session)
    assert [path.name for path in tmp_path.iterdir()] == ["someone-else"]


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_dir(cluster_session)


def test_cached_unpersists_when_outermost_context_exits(spark):
    df = spark.range(11)
    with pytest.raises(ZeroDivisionError), scratch.cached(df):
        with scratch.cached(df):
            pass
        assert df.storageLevel.useDisk
        raise ZeroDivisionError
    assert not df.storageLevel.useDisk


def test_default_settings_respect_user_overrides_and_survive_nested_contexts(spark):
    session = spark.newSession()
    session.conf.set("tuning.chosen", "theirs")
    defaults = {"tuning.chosen": "ours", "tuning.open": "ours"}
    with default_settings(session, defaults):
        with default_settings(session, defaults):
            pass
        assert [session.conf.get(key) for key in defaults] == ["theirs", "ours"]
    assert [session.conf.get(key, None) for key in defaults] == ["theirs", None]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 2, 3])
    assert sorted(results) == [2, 3]
