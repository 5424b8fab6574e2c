"""Test the CLI and Spark session setup."""

from types import SimpleNamespace

import pytest

from lapsewatch import cli, session


def parse_job_arguments(command: str) -> dict:
    return cli.get_job_arguments(cli.build_parser().parse_args(command.split()))


def test_job_that_writes_requires_output_dir():
    with pytest.raises(SystemExit):
        parse_job_arguments("feature_mart --data-dir d")


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert [name for name in cli.discover_jobs() if name not in help_text] == []


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
