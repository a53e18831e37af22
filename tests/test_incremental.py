"""Tests that incremental merges are idempotent and independent of batch boundaries."""

from datetime import date, datetime

from smelthouse import schemas
from smelthouse.incremental.date_gate import load_valid_days
from smelthouse.sources.tables import read_table
from tests.odd_rows import generate_edge_case_tables
from tests.support import assert_same_rows, create_df


def make_out_of_order_batches(spark, table_name):
    """Return out-of-order batches that split individual loads and include a replayed batch."""
    rows = generate_edge_case_tables()[table_name]
    return [
        create_df(spark, batch, table_name)
        for batch in (rows[1::2], rows[::2], rows[1::2])
    ]


def make_order_line(order_number, day, amount, *load_time):
    return (order_number, "P1", 1, day, 0, 0, amount, 1, amount, *load_time)


def test_rejected_daily_load_leaves_table_unchanged(spark, warehouse):
    monday = datetime(2025, 1, 6, 8)
    tuesday = datetime(2025, 1, 7, 8)
    table = warehouse.table("silver", "accepted")
    valid_rows = [
        make_order_line("O1", 20250105, 10, monday),
        make_order_line("O2", 0, 20, tuesday),
    ]
    load_valid_days(table, create_df(spark, valid_rows, schemas.SALES_DELIVERIES))
    reload_df = create_df(
        spark,
        [*valid_rows, make_order_line("O3", 20250230, 30, tuesday)],
        schemas.SALES_DELIVERIES,
    )
    assert_same_rows(
        load_valid_days(table, reload_df),
        [
            (monday.date(), 1, 0, None, True, 1),
            (tuesday.date(), 2, 1, 20250230, False, 1),
        ],
    )
    assert_same_rows(table.read().select("sls_ord_num"), [("O1",), ("O2",)])
