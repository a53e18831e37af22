"""Tests for silver cleaning rules against hand-written expected rows. All names are synthetic."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from smelthouse import schemas
from smelthouse.functions.dates import date_from_number
from smelthouse.plans.silver import to_silver
from tests.odd_rows import NO_BREAK, WIDE_SPACE
from tests.support import assert_same_rows, create_df

RUN_DATE = date(2025, 4, 1)
MAY = date(2020, 5, 1)
JUNE = date(2020, 6, 1)
JULY = date(2020, 7, 1)


def clean_rows(spark, table_name, rows, **options):
    silver_df = to_silver(
        table_name, create_df(spark, rows, table_name), RUN_DATE, **options
    )
    assert silver_df.schema.simpleString() == schemas.SILVER[table_name].simpleString()
    return silver_df


def test_customer_deduplication_keeps_latest_and_breaks_ties_by_smallest_raw_row(spark):
    records = [
        (1, "K1", "Old", "Lind", "S", "F", MAY),
        (1, "K1", f"{NO_BREAK}New ", "Lind\t", " m", f"f{WIDE_SPACE}", JUNE),
        (1, "K1", "Undated", "Lind", "S", "F", None),
        (2, None, "Aaa", None, "S", "M", MAY),
        (2, "K2", "Bea", None, "S", "M", MAY),
        (2, "K2", " Zed", "  ", "X", None, MAY),
        (3, "K3", None, None, None, "M\t", None),
        (None, "K4", "Nobody", "Lind", "S", "M", MAY),
    ]
    assert_same_rows(
        clean_rows(spark, schemas.CUSTOMERS, records),
        [
            (1, "K1", "New", "Lind\t", "Married", "Female", JUNE),
            (2, "K2", "Zed", "", "n/a", "n/a", MAY),
            (3, "K3", None, None, "n/a", "n/a", None),
        ],
    )


def test_product_end_date_is_derived_from_next_version_per_raw_key(spark):
    versions = [
        (1, "AB-CD-X-1", "Tent", None, "m ", MAY, date(1999, 1, 1)),
        (2, "AB-CD-X-1", "Tent", -4, "R", JULY, None),
        (2, "AB-CD-X-1", "Tent", -4, "R", JULY, None),
        (3, "EF-GH-X-1", "Mat ", 5, "Q", JUNE, JULY),
        (4, "EF-GH-X-1", "Mat ", 5, None, None, None),
        (5, "A-B", None, 0, "s", MAY, None),
        (6, None, None, 0, "T", MAY, None),
        (7, None, None, 0, "T", JUNE, None),
    ]
    end_of_june = date(2020, 6, 30)
    assert_same_rows(
        clean_rows(spark, schemas.PRODUCTS, versions),
        [
            (1, "AB_CD", "X-1", "Tent", 0, "Mountain", MAY, end_of_june),
            (2, "AB_CD", "X-1", "Tent", -4, "Road", JULY, end_of_june),
            (2, "AB_CD", "X-1", "Tent", -4, "Road", JULY, None),
            (3, "EF_GH", "X-1", "Mat ", 5, "n/a", JUNE, None),
            (4, "EF_GH", "X-1", "Mat ", 5, "n/a", None, None),
            (5, "A_B", "", None, 0, "Sport", MAY, None),
            (6, None, None, None, 0, "Touring", MAY, date(2020, 5, 31)),
            (7, None, None, None, 0, "Touring", JUNE, None),
        ],
    )


def test_amount_and_price_are_corrected_independently_from_raw_values(spark):
    cases = {
        (20, 2, 10): (20, 2, 10),
        (21, 2, 10): (20, 2, 10),
        (None, 2, -10): (20, 2, None),
        (30, 2, -10): (20, 2, 15),
        (5, 2, None): (5, 2, 2),
        (7, 2, 0): (0, 2, 4),
        (-5, 2, None): (None, 2, -2),
        (9, 0, None): (9, 0, None),
        (9, None, 3): (9, None, 3),
        (6, -2, 3): (-6, -2, 3),
    }
    order_lines = [(repr(raw), "P", 1, None, None, None, *raw) for raw in cases]
    silver_df = clean_rows(spark, schemas.SALES, order_lines)
    assert_same_rows(
        silver_df.select("sls_ord_num", "sls_sales", "sls_quantity", "sls_price"),
        [(repr(raw), *expected) for raw, expected in cases.items()],
    )


def test_date_from_number_matches_python_dates(spark):
    def try_parse_date(number):
        try:
            return date(number // 10000, number // 100 % 100, number % 100)
        except ValueError:
            return None

    years = (1000, 1582, 1700, 1800, 1900, 2000, 2021, 2022, 2023, 2024, 2400, 9999)
    numbers = [
        year * 10000 + month_day for year in years for month_day in (*range(1400), 9999)
    ]
    malformed = [None, 0, -20240101, 2024011, 9991231, 100000101, 2**63 - 1, -(2**63)]
    parsed_df = create_df(
        spark, [(number,) for number in numbers + malformed], "number bigint"
    ).select("number", date_from_number("number").cast("string"))
    expected = [
        (n, day and day.isoformat()) for n in numbers for day in [try_parse_date(n)]
    ]
    assert_same_rows(parsed_df, expected + [(number, None) for number in malformed])


def test_strict_mode_raises_only_on_invalid_eight_digit_dates(spark):
    accepted_rows = [("O1", "P", 1, 20240229, 0, 2024011, 1, 1, 1)]
    silver_df = clean_rows(spark, schemas.SALES, accepted_rows, strict_dates=True)
    assert_same_rows(
        silver_df.select(*schemas.SALES_DATES), [(date(2024, 2, 29), None, None)]
    )

    invalid_rows = [("O2", "P", 1, 20240229, 20250230, None, 1, 1, 1)]
    with pytest.raises(
        PySparkException, match="impossible date in sls_ship_dt: 20250230"
    ):
        clean_rows(spark, schemas.SALES, invalid_rows, strict_dates=True).collect()


def test_demographics_cleaning_strips_prefix_once_and_nulls_future_birth_dates(spark):
    rows = [
        ("NASK1", RUN_DATE, " female"),
        ("NASNASK2", date(2025, 4, 2), "M"),
        ("nasK3", date(1900, 1, 1), ""),
        (" NASK4", None, None),
    ]
    assert_same_rows(
        clean_rows(spark, schemas.DEMOGRAPHICS, rows),
        [
            ("K1", RUN_DATE, "Female"),
            ("NASK2", None, "Male"),
            ("nasK3", date(1900, 1, 1), "n/a"),
            (" NASK4", None, "n/a"),
        ],
    )


def test_unmapped_countries_preserve_case_and_whitespace(spark):
    rows = [
        ("K-1-2", " DE "),
        ("K3", "USA"),
        (None, NO_BREAK),
        ("-", None),
        ("K5", "usa "),
    ]
    assert_same_rows(
        clean_rows(spark, schemas.LOCATIONS, rows),
        [
            ("K12", "Germany"),
            ("K3", "United States"),
            (None, "n/a"),
            ("", "n/a"),
            ("K5", "usa "),
        ],
    )


def test_maintenance_flag_parses_to_boolean_or_null(spark):
    flags = {
        "Yes": True,
        f"t{NO_BREAK}": True,
        "NO": False,
        "0": False,
        "y\t": None,
        None: None,
    }
    rows = [(text, "Camp ", None, text) for text in flags]
    expected = [(text, "Camp ", None, flag) for text, flag in flags.items()]
    assert_same_rows(clean_rows(spark, schemas.CATEGORIES, rows), expected)
