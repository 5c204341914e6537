"""Tests for the command-line interface."""

import shlex

from shelfcast.cli import main
from tests.builders import panel


def run(command: str) -> int:
    return main(shlex.split(command))


def test_runs_query_by_name(spark, small_dir, capsys):
    assert run(f"query panel_profile --input {small_dir}") == 0
    assert "always_zero_series" in capsys.readouterr().out


def test_invalid_input_prints_error_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    (tmp_path / "export.csv").write_text("itemsku,daydate\n1,2024-11-01")
    assert (
        run(f"preprocess --input {tmp_path}/export.csv --output {tmp_path}/month") == 1
    )
    assert "lacks required columns" in capsys.readouterr().err
