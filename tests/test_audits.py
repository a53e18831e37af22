"""Tests for audits of dropped records, unknown codes and daily loads. All rows are synthetic."""

from datetime import date, datetime

from smelthouse import schemas
from smelthouse.incremental.delivery_profile import profile_daily_loads
from smelthouse.quality.discards import (
    find_dropped_customer_records,
    find_unknown_codes,
)
from tests.shop import SHOP_TABLES
from tests.support import assert_same_rows, create_df


def test_reports_reason_for_each_dropped_customer_record(spark):
    def make_record(customer_id, name, year):
        return (customer_id, "K", name, None, None, None, year and date(year, 1, 1))

    rows = [make_record(1, "Ada", 2024)] * 3 + [
        make_record(1, "Eva", 2024),
        make_record(1, "Abe", None),
    ]
    rows += [
        make_record(2, "Ida", None),
        make_record(None, "Ola", 2024),
        make_record(None, "Ola", 2024),
    ]
    dropped_df = find_dropped_customer_records(
        create_df(spark, rows, schemas.CUSTOMERS)
    )
    assert_same_rows(
        dropped_df.select("cst_firstname", "reason", "dropped_rows"),
        [
            ("Ada", "copy", 2),
            ("Eva", "tie", 1),
            ("Abe", "superseded", 1),
            ("Ola", "no_id", 2),
        ],
    )


def test_find_unknown_codes_ignores_blank_and_known_codes(spark):
    gender_rows = [
        (None, None, code) for code in (None, "", " ", " female", "W", "W", "M\t")
    ]
    tables = SHOP_TABLES | {schemas.DEMOGRAPHICS: gender_rows}
    unknown_df = find_unknown_codes(
        {name: create_df(spark, rows, name) for name, rows in tables.items()}
    )
    assert_same_rows(
        unknown_df.drop("table_name"), [("gen", "W", 2), ("gen", "M\t", 1)]
    )


def test_load_profile_counts_null_key_new_updated_and_resent_rows(spark):
    def make_line(order_number, amount, *load_time):
        return (order_number, "P1", 1, 20250102, 0, None, amount, 1, amount, *load_time)

    monday = datetime(2025, 1, 6)
    friday = datetime(2025, 1, 10)
    extract_df = create_df(
        spark, [make_line("O1", 10), make_line("O9", 10)], schemas.SALES
    )
    delivery_rows = [
        make_line("O1", 10, monday),
        make_line("O2", 5, monday),
        make_line(None, 5, monday),
    ]
    delivery_rows += [
        make_line("O1", 11, friday),
        make_line("O1", 11, friday),
        make_line("O2", 5, friday),
    ]
    assert_same_rows(
        profile_daily_loads(
            extract_df, create_df(spark, delivery_rows, schemas.SALES_DELIVERIES)
        ),
        [(monday.date(), 3, 1, 1, 0, 1), (friday.date(), 3, 0, 0, 1, 2)],
    )
