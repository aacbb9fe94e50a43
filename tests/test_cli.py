"""Tests for the command-line interface."""

import pytest

from crustline import cli
from crustline.catalog import discover_jobs
from crustline.sources.database import Database
from tests.support import assert_meets_specification


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_writes_report_to_table_named_after_job(spark, messy_dir, tmp_path):
    cli.main(["volume_by_hour", messy_dir, "--output-dir", str(tmp_path)])
    stored_df = Database(spark, tmp_path).read("volume_by_hour")
    assert_meets_specification("volume_by_hour", stored_df, messy_dir)


def test_exposes_job_parameters_as_cli_options(messy_dir, capsys):
    cli.main(["weekly_signups_anchored", messy_dir, "--anchor", "2021-01-02"])
    assert "2021-01-09" in capsys.readouterr().out


def test_streaming_job_writes_checkpoint_next_to_output_table(messy_dir, tmp_path):
    options = ["--output-dir", str(tmp_path), "--files-per-batch", "1"]
    cli.main(["stream_runner_success", messy_dir, *options])
    assert {path.name for path in tmp_path.iterdir()} == {
        "_checkpoints",
        "runner_success",
    }
