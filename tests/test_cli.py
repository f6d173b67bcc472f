"""Tests for the CLI, using the standard datasets and a source with custom headers."""

import json
from datetime import date
from pathlib import Path

import pytest

from cupel.cli import main
from cupel.commands import COMMANDS
from cupel.jobs import JOBS
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import sale, write_bronze, write_text

DEFINITIONS = [
    {
        "name": "days",
        "table": "Days",
        "bronze_folder": "Days",
        "dates": ["Day"],
        "transform": "calendar",
        "columns": {"date": "day", "month": "Month", "year": "Year"},
    },
    {
        "name": "orders",
        "table": "Orders",
        "bronze_folder": "Orders*",
        "dates": ["Stocked On"],
        "transform": "sales",
        "columns": {
            "order_number": "Order.No",
            "line_item": "Line",
            "quantity": "Units",
            "stock_date": "Stocked On",
        },
    },
]
EXPORTS = {
    "Days": "Day\n6/30/2017\n",
    "Orders_2016": "Order.No,Line,Units,Stocked On,Channel\nSO1,2,3,9/21/2001,web\n",
    "Orders_2017": "ORDER.NO,LINE,UNITS,STOCKED ON,CHANNEL\nSOS,1,,2001-09-22,\n",
}


@pytest.fixture
def awkward_bronze(tmp_path) -> str:
    return write_bronze(tmp_path / "bronze", generate_edge_case_tables())


def test_known_error_prints_one_line_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert main(["publish", str(tmp_path)]) == 1
    assert (
        capsys.readouterr().err
        == f"cupel: no finished load has written {tmp_path}/calendar\n"
    )


@pytest.mark.parametrize(
    "command", ["run sales_late_arrivals @bronze", "stream sales @bronze @target"]
)
def test_header_mismatch_reports_file_path_in_batch_and_streaming(
    spark, tmp_path, capsys, command
):
    write_text(tmp_path / "bronze/Sales_2023/wrong.csv", "a,b\n1,2\n")
    assert main(command.replace("@", f"{tmp_path}/").split()) == 1
    assert capsys.readouterr().err.strip().endswith("Sales_2023/wrong.csv")


def test_missing_path_is_reported_without_stack_trace(spark, tmp_path, capsys):
    assert main(["purge", f"{tmp_path}/no_updates", f"{tmp_path}/silver"]) == 1
    [error_line] = capsys.readouterr().err.splitlines()
    assert "no_updates" in error_line


def test_every_command_and_job_is_documented():
    root = Path(__file__).parents[1]
    readme, job_guide = (
        (root / name).read_text(encoding="utf-8")
        for name in ("README.md", "docs/jobs.md")
    )
    assert [name for name in COMMANDS if f"`{name}" not in readme] == []
    assert [name for name in JOBS if f"`{name}`" not in job_guide] == []
