import tempfile
from unittest.mock import Mock

import pytest

from copydesk.session import run_concurrently, new_scratch_path, get_shared_folder


def mock_session_without_checkpoint_dir(master):
    spark_context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=spark_context, **{"conf.get.return_value": None})


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_temp_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_checkpoint_dir(master))


def test_local_mode_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    session = mock_session_without_checkpoint_dir("local[2]")
    get_shared_folder(session)
    (checkpoint_dir,) = tmp_path.iterdir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(str(checkpoint_dir))


def test_scratch_path_uses_configured_checkpoint_dir(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    assert new_scratch_path(spark, "trial").startswith(f"file:{tmp_path}/")


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
