"""End-to-end tests of the data lake lifecycle through the CLI."""

import re
from pathlib import Path

import pytest
from wayledger.cli import main


def test_cli_commands_end_to_end(spark, odd_dir, tmp_path, capsys):
    lake = str(tmp_path / "lake")

    def run_cli(*args: str) -> str:
        main(args)
        return capsys.readouterr().out

    assert "rows=14" in run_cli("bootstrap", lake, "--tables", odd_dir, "--expect")
    run_cli("compare", lake)
    assert "no backup" in run_cli("restore", lake)
    assert "added=3" in run_cli("ingest", lake, odd_dir)
    assert "invalid_required" in run_cli("inspect", lake, "good")
    run_cli("inspect", lake, "good", "--output", str(tmp_path / "good"))
    assert spark.read.parquet(str(tmp_path / "good" / "lineage")).count() % 14 == 0
    assert "added=0" in run_cli("merge-runs", lake, "--run-id", "good")
    with pytest.raises(SystemExit, match="not as expected"):
        run_cli("compare", lake)
    for job in ("ingest", "merge"):
        run_cli("stream", lake, odd_dir, job)
    assert "[[21]]" in run_cli("ask", lake, "SELECT count(*) FROM booking_analytics")
    assert "Restored" in run_cli("restore", lake)
    unused = run_cli("compact", lake)
    assert (
        "analytics/rows/batch=000003" in unused
        and "analytics/rows/batch=000001" not in unused
    )
    by_city = run_cli(
        "metrics",
        lake,
        "bookings",
        "--by",
        "destination_city",
        "--where",
        "is_confirmed",
    )
    assert "|Olvenida|3|" in by_city.replace(" ", "")
    run_cli(
        "metrics",
        lake,
        "bookings",
        "--by",
        "booking_id",
        "--output",
        str(tmp_path / "each"),
    )
    assert spark.read.parquet(str(tmp_path / "each")).count() == 17
    assert "duplicate_ids" in run_cli("validate", lake)
    run_cli("query", odd_dir, "top_destinations", "--output", str(tmp_path / "top"))
    assert spark.read.parquet(str(tmp_path / "top")).count() <= 5


def test_unknown_metric_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["metrics", "lake", "profit"])
    assert "confirmed_revenue" in capsys.readouterr().err
