"""Tests for the CLI, run in the shared test SparkSession. Malformed records are synthetic."""

import shlex
import uuid
from unittest.mock import DEFAULT, create_autospec, patch

import pytest

from tallydock import FolderStore
from tallydock.cli import commands, main
from tests.building import make_csv_text
from tests.comparison import assert_rows, collect_rows

STAGING_OPTIONS = [
    "--job-name nightly",
    "--input landing",
    "--folder tables",
    "--table staging",
]


def run(command_line):
    return main(shlex.split(command_line))


@pytest.mark.parametrize("missing", STAGING_OPTIONS)
def test_missing_option_exits_with_usage_error(capsys, missing):
    with pytest.raises(SystemExit, match="2"):
        run(
            "staging-load "
            + " ".join(option for option in STAGING_OPTIONS if option != missing)
        )
    assert missing.split()[0] in capsys.readouterr().err.splitlines()[-1]


def test_failed_file_returns_exit_code_one_and_export_round_trips(
    spark, landing, tmp_path, caplog
):
    files = landing({1: make_csv_text('"",X,,1,2'), 2: make_csv_text("A,X,20x4,1,2")})
    folder_option = f"--folder {tmp_path}/tables"
    assert run(f"raw-load --input {files.location} {folder_option} --table raw") == 1
    assert "2.csv: not_integer in record 1" in caplog.text
    assert run(f"export {folder_option} --table raw --to {tmp_path}/out") == 0
    assert run(f"raw-load --input {tmp_path}/out {folder_option} --table raw") == 0
    stored_df = (
        FolderStore(spark, f"{tmp_path}/tables").read("raw").drop("ingestion_timestamp")
    )
    assert_rows(stored_df, [(key, "", "X", None, 1, 2) for key in (1, 2)])


def test_check_files_reports_delimiter_header_and_duplicates(spark, landing, tmp_path):
    files = landing(
        {1: make_csv_text("A,X,2024,1,2"), 2: make_csv_text("A,X,2024,1,2"), 3: "a;b\n"}
    )
    assert run(f"check-files --input {files.location} --output {tmp_path}/out") == 0
    findings_df = spark.read.parquet(f"{tmp_path}/out")
    assert sorted(
        collect_rows(findings_df, "delimiter", "verdict", "is_duplicate")
    ) == [
        ("comma", "exact", False),
        ("comma", "exact", True),
        ("semicolon", "mismatch", False),
    ]


def test_report_prints_to_stdout_without_output_folder(spark, odd_dir, capsys):
    assert run(f"report load_history --data {odd_dir}") == 0
    assert "first_record_id" in capsys.readouterr().out


@pytest.mark.parametrize("name", commands.COMMANDS)
def test_command_declares_options_required_by_its_job(
    spark, landing, odd_dir, tmp_path, name
):
    args_by_option = {
        "plan": "preview",
        "store": f"--folder {tmp_path}",
        "--input": f"--input {landing({1: make_csv_text()}).location}",
        "--data": f"--data {odd_dir}",
        **{
            option: f"{option} {tmp_path}"
            for option in ("--folder", "--feed", "--checkpoint")
        },
        **{
            option: f"{option} name"
            for option in ("--job-name", "--table", "--target", "--to")
        },
        **{
            option: f"{option} 2025-01-06"
            for option in ("--run-time", "--start", "--end")
        },
    }
    jobs = (
        "loads",
        "maintenance",
        "streaming",
        "deliveries",
        "load_modes",
        "export_csv",
    )
    mocks = {job: create_autospec(getattr(commands, job)) for job in (*jobs, "log")}
    _, options = commands.COMMANDS[name]
    store_patch = patch.multiple(FolderStore, read=DEFAULT, retire_replaced=DEFAULT)
    with patch.multiple(commands, **mocks), store_patch:
        assert (
            run(
                " ".join(
                    [name, *(args_by_option.get(option, "") for option in options)]
                )
            )
            == 0
        )
