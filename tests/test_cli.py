from __future__ import annotations

import json

import pytest

from musterlake.cli import EXIT_BAD_INPUT, main
from musterlake.policy import SALARY_BANDS
from tests.helpers import employee, create_df, query, utc_datetime


def test_cli_publishes_and_shows_tables(spark, tmp_path, capsys):
    target_args = ["--target", str(tmp_path / "hr lake")]
    assert (
        main(
            ["generate", *target_args, "--rows", "30", "--run-time", "2026-05-03T08:00"]
        )
        == 0
    )
    assert "quality_employment_status" in capsys.readouterr().out
    assert main(["show", *target_args, "quality_summary_report"]) == 0
    assert "|30 " in capsys.readouterr().out
    assert main(["show", *target_args, "quality_salary_distribution"]) == 0
    output = capsys.readouterr().out
    label_positions = [output.index(label) for label in SALARY_BANDS.labels]
    assert label_positions == sorted(label_positions)


def test_cli_reports_invalid_input(spark, tmp_path, capsys):
    create_df(spark, [employee("")]).write.parquet(str(tmp_path / "export"))
    for command in ("refresh", "stream"):
        assert (
            main(
                [
                    command,
                    "--source",
                    str(tmp_path / "export"),
                    "--target",
                    str(tmp_path / command),
                ]
            )
            == EXIT_BAD_INPUT
        )
        assert "valid_employee_id" in capsys.readouterr().err


@pytest.mark.parametrize(
    "name",
    ["quality.profile", "quality.profile.column_profile", "no.such.job", "not a name"],
)
def test_cli_rejects_invalid_job_names(capsys, name):
    with pytest.raises(SystemExit):
        main(["job", name, "--data", "unused", "--target", "unused"])
    assert "not a ready-made job" in capsys.readouterr().err
