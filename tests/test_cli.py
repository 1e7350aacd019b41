"""Test the command-line interface."""

import pytest

from stallbook import Warehouse, queries
from stallbook.cli import main
from stallbook.plans.cleaning import BadRecordError


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(queries.__all__) <= set(capsys.readouterr().out.split())


def test_query_accepts_options_and_stores_result(spark, messy, tmp_path, capsys):
    main(
        [
            "late_cities",
            "--input",
            messy,
            "--output",
            str(tmp_path),
            "--k",
            "2",
            "--states",
            "VL",
        ]
    )
    stored_df = Warehouse.open(spark, tmp_path).report("queries").read("late_cities")
    assert [row.state for row in stored_df.collect()] == ["VL", "VL"]
    assert "late_pct" in capsys.readouterr().out


def test_job_accepts_job_specific_flags(spark, messy, tmp_path):
    with pytest.raises(BadRecordError):
        main(
            [
                "refresh_warehouse",
                "--input",
                messy,
                "--output",
                str(tmp_path),
                "--strict",
            ]
        )
