"""Test that intermediate results are written to shared storage so jobs survive shuffle data loss."""

import threading
from unittest import mock

import pytest

from spendloom import session


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = session.materialize(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get(session.CHECKPOINT_DIR) in file for file in files
    )


def test_cluster_without_checkpoint_dir_raises_instead_of_using_local_dir():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match=session.CHECKPOINT_DIR):
        session.get_shared_folder(mock_spark)
