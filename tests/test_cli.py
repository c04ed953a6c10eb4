"""Tests for the command-line interface and date range validation."""

from datetime import date

import pytest

from ardoise.catalog import JOBS
from ardoise.cli import build_parser, main
from ardoise.period import Period
from tests.support import assert_matches_sql_definition, collect_sorted_rows

TODAY = date(2025, 3, 1)


def test_period_defaults_to_full_history_through_yesterday():
    assert Period.checked(today=TODAY) == Period(date(2017, 1, 1), date(2025, 2, 28))
    assert Period.checked(TODAY, TODAY, today=TODAY) == Period(TODAY, TODAY)


@pytest.mark.parametrize(
    ("start", "end", "complaint"),
    [
        (date(2016, 12, 31), None, "before 2017-01-01"),
        (date(2024, 1, 2), date(2024, 1, 1), "after its end"),
        (None, date(2025, 3, 2), "in the future"),
    ],
)
def test_rejects_invalid_period(start, end, complaint):
    with pytest.raises(ValueError, match=complaint):
        Period.checked(start, end, today=TODAY)


def test_every_job_is_a_documented_command():
    usage = build_parser().format_help()
    assert all(name in usage and job.__doc__ for name, job in JOBS.items())


def test_job_accepts_options_and_writes_output(spark, hostile_dir, tmp_path):
    output_path = str(tmp_path / "result")
    period_args = ["--start", "2024-01-01", "--end", "2024-06-30"]
    main(
        [
            "period_statement",
            "--data",
            str(hostile_dir),
            "--out",
            output_path,
            *period_args,
        ]
    )
    assert_matches_sql_definition(
        spark.read.parquet(output_path), "half_year_statement", hostile_dir
    )


def test_account_query_export_and_compaction_commands(spark, hostile_dir, tmp_path):
    def run_command(command, *options):
        path_args = ["--data", str(hostile_dir), "--store", str(tmp_path / "store")]
        main([command, *path_args, "--out", str(tmp_path / command), *options])
        return spark.read.parquet(str(tmp_path / command))

    account_args = ["--tenant-id", "1", "--nom", "Ana"]
    ledger_df = run_command("read_table", "--table", "ledger_rows")
    account_df = ledger_df.where("tenant_id = 1 AND nom = 'Ana'")
    movements_df = run_command(
        "account_movements",
        *account_args,
        "--start",
        "2024-02-29",
        "--end",
        "2024-03-01"
    )
    assert (
        movements_df.count()
        == account_df.where("date_text IN ('2024-02-29', '2024-03-01')").count()
        > 0
    )

    run_command("ledger_csv_export")
    export_df = run_command(
        "download_export", *account_args, "--csv-dir", str(tmp_path / "csv")
    )
    assert export_df.count() == account_df.count() + 1
    assert min((tmp_path / "csv").glob("part-*")).read_text().startswith("nom,date,")
    assert collect_sorted_rows(
        run_command("compact_table", "--table", "ledger_rows")
    ) == collect_sorted_rows(ledger_df)


@pytest.mark.parametrize(
    ("mistake", "complaint"),
    [
        (["--start", "2016-01-01"], "before 2017-01-01"),
        (["--data", "no/such/folder"], "no data folder"),
        (["--out", "."], "exists already"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    hostile_dir, capsys, mistake, complaint
):
    with pytest.raises(SystemExit) as exc_info:
        main(["period_statement", "--data", str(hostile_dir), *mistake])
    assert exc_info.value.code == 2 and complaint in capsys.readouterr().err
