"""Tests for the corpus report CLI."""

import pytest

from shoptally.llm import __main__ as command_line


def test_writes_report_as_parquet(spark, small_sample, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    command_line.main(["page_main_text", small_sample, str(tmp_path)])
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == spark.read.parquet(f"{small_sample}/pages.parquet").count()
    )


def test_help_lists_reports(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert "benchmark_contamination" in capsys.readouterr().out
