"""Tests for the CLI, from publishing a corpus to reading reports and panels."""

import json

import pytest

from atalaya.cli import main


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args):
        assert main([str(arg) for arg in args], spark) == 0
        return [
            json.loads(line) for line in capsys.readouterr().out.split("\n") if line
        ]

    return run_cli


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert "classify_posts" in capsys.readouterr().out


def test_run_passes_parameters_and_saves_result(spark, command, awkward_dir, tmp_path):
    output_rows = command(
        "run", "shorten_texts", "--data", awkward_dir, "--set", "limit=10", "--rows", 5
    )
    assert len(output_rows) == 5 and all(
        len(row["short_text"]) <= 10 for row in output_rows
    )
    command("run", "topic_board", "--data", awkward_dir, "--save", tmp_path / "board")
    assert spark.read.parquet(str(tmp_path / "board")).count() == 8


@pytest.mark.parametrize(
    "arguments",
    [["no_such_job"], ["clean_text", "--set", "cap=1"], ["refresh_daily_trend"]],
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", "anywhere"])


def test_end_to_end_from_corpus_to_reports_and_panels(command, awkward_dir, tmp_path):
    dir_args = "--data", awkward_dir, "--out", tmp_path
    num_posts = len(command("run", "publish_corpus", *dir_args, "--rows", 1000))
    command("monitor", *dir_args)
    assert command("panel", "metrics", *dir_args)[0]["total_processed"] == 0
    command("run", "publish_corpus", *dir_args)
    command("monitor", *dir_args)
    assert command("panel", "metrics", *dir_args)[0]["total_processed"] == num_posts
    assert [
        (result["ok"], result["input_posts"])
        for result in command("reports", *dir_args)
    ] == [(True, num_posts)] * 5
    assert sum(day["records"] for day in command("compact", *dir_args)) == num_posts
    assert {
        report["reports_ran"] for report in command("panel", "batch_status", *dir_args)
    } == {5}
