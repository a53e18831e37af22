"""End-to-end CLI tests, from ingesting extracts and deliveries to querying results."""

import csv
from datetime import date, datetime
from uuid import uuid4

import pytest

from smelthouse import cli, schemas
from tests.shop import SHOP_TABLES
from tests.support import create_df, write_data_folder


@pytest.fixture
def prefix() -> str:
    return f"cli_{uuid4().hex}_"


@pytest.fixture
def run(spark, tmp_path, prefix, capsys):
    """Provide a CLI runner that returns stdout with spaces removed to ignore table padding."""

    def run_command(*args: str, exit_code: int = 0) -> str:
        warehouse_args = [
            "--warehouse",
            str(tmp_path / "warehouse"),
            "--namespace-prefix",
            prefix,
        ]
        assert cli.main([*args, *warehouse_args], spark) == exit_code
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_job_writes_tables_to_warehouse(run, tmp_path, prefix):
    data_dir = write_data_folder(tmp_path / "data", SHOP_TABLES)
    assert "|Camp|30|" in run("job", "revenue_by_category", data_dir)
    run("job", "silver_erp_cust_az12", data_dir, "--run-date", "1980-01-01")
    assert "|K5|NULL|Female|" in run(
        "sql", f"SELECT * FROM {prefix}silver.erp_cust_az12"
    )


def test_stream_processes_available_files_and_resumes_from_checkpoint(
    spark, run, tmp_path, prefix
):
    input_dir = tmp_path / "inbox"
    for day in (2, 3):
        order_line = ("O1", "P1", 5, 20240105, 0, 0, 10, 1, 10, datetime(2025, 1, day))
        batch_dir = input_dir / schemas.SALES_DELIVERIES / str(day)
        create_df(spark, [order_line], schemas.SALES_DELIVERIES).write.parquet(
            str(batch_dir)
        )
        run("stream", "sales_quality_monitor", str(input_dir), "--once")
    assert "|2|" in run(
        "sql", f"SELECT sum(row_count) FROM {prefix}audit.daily_sales_faults"
    )


def test_load_fails_before_writing_when_extract_is_missing(run, tmp_path):
    (tmp_path / "extracts").mkdir()
    run("load", "--extracts", str(tmp_path / "extracts"), exit_code=1)
    assert not (tmp_path / "warehouse").exists()
