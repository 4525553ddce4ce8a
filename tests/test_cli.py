"""Tests for the command-line interface."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from shelfwatch import cli
from shelfwatch.catalog import JOBS
from shelfwatch.sources.inputs import stream_table
from shelfwatch.streaming.windows import HealthWindows
from tests.support import assert_rows_equal, at


def test_options_match_job_parameters():
    argv = ["alert_run", "in", "--as-of", "2025-03-17T02:00+02:00", "--lookback", "10m"]
    options = cli.build_parser().parse_args(argv)
    assert (options.as_of, options.lookback) == (at(), timedelta(minutes=10))
    assert options.work_dir is None


def test_as_of_defaults_to_current_time():
    started = datetime.now(UTC)
    assert (
        started
        <= cli.build_parser().parse_args(["alert_run", "in"]).as_of
        <= datetime.now(UTC)
    )


def test_rejects_malformed_duration(capsys):
    with pytest.raises(SystemExit):
        cli.main(["stream_ingest_orders", "in", "--every", "soon"])
    assert "invalid duration" in capsys.readouterr().err


def test_help_and_readme_list_every_job():
    help_text = cli.build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in JOBS if name not in help_text or f"| `{name}` |" not in readme
    ] == []


def test_runs_job_and_writes_output(spark, shop_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output_path = str(tmp_path / "result")
    options = ["--as-of", at().isoformat(), "--lookback", "7d", "--output", output_path]
    cli.main(["stockout_recent", shop_dir, *options])
    expected_df = JOBS["stockout_recent"](spark, shop_dir, lookback=timedelta(days=7))
    assert_rows_equal(spark.read.parquet(output_path), expected_df)


def test_keyboard_interrupt_stops_active_streams(
    spark, workspace, empty_dir, monkeypatch
):
    def interrupted_job(spark, data_dir):
        """Start a stream that runs indefinitely, then raise KeyboardInterrupt."""
        HealthWindows(workspace, timedelta(hours=1)).start(
            stream_table(spark, data_dir, "failed_events")
        )
        raise KeyboardInterrupt

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setattr(cli, "JOBS", {"interrupted_job": interrupted_job})
    with pytest.raises(SystemExit, match="interrupted"):
        cli.main(["interrupted_job", empty_dir])
    assert spark.streams.active == []
