"""Compare reports and quality checks with hand-computed results, including order where guaranteed.

The shop data is synthetic. Customer 5 has two countries in the ERP, so join fan-out duplicates
their order lines in the gold layer.
"""

from datetime import date

import pytest

from smelthouse import schemas
from smelthouse.jobs import JOBS
from tests.shop import SHOP_TABLES
from tests.support import assert_same_rows, write_data_folder

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
TABLES = SHOP_TABLES | {
    schemas.CUSTOMERS: [
        *SHOP_TABLES[schemas.CUSTOMERS],
        (11, "K11", None, None, None, None, None),
    ],
    schemas.LOCATIONS: [
        ("K-5", "US"),
        ("K5", "DE"),
        ("K11", "chile"),
        ("K0", " "),
        ("K0", "USA"),
    ],
    schemas.PRODUCTS: [
        *SHOP_TABLES[schemas.PRODUCTS],
        (2, "XX-XX-P2", "Peg", 1, "M", MARCH, None),
    ],
    schemas.SALES: [
        ("O1", "P1", 5, 20240130, 20240202, 20240131, 20, 2, 10),
        ("O2", "P2", 5, 20240301, 20240301, 20240310, 30, 1, 30),
        ("O3", "P1", 9, 20240131, 20240201, None, 7, 1, 7),
        ("O4", "P1", 11, 20240229, 0, 0, None, None, None),
        ("O5", "P9", 404, 0, 0, 0, 1, 1, 1),
    ],
}


@pytest.fixture
def rows_of(spark, tmp_path):
    def run_job(job_name: str, **overrides: list[tuple]) -> list[tuple]:
        return list(
            map(
                tuple,
                JOBS[job_name](
                    spark, write_data_folder(tmp_path, TABLES | overrides)
                ).collect(),
            )
        )

    return run_job


def test_customer_in_two_countries_duplicates_fact_rows(rows_of):
    keys = [
        ("O1", 1, 1),
        ("O1", 1, 2),
        ("O2", 2, 1),
        ("O2", 2, 2),
        ("O3", 1, 3),
        ("O4", 1, 4),
    ]
    assert_same_rows(
        (row[:3] for row in rows_of("gold_fact_sales")), [*keys, ("O5", None, None)]
    )


def test_reports_sort_by_total_desc_or_month_asc_with_nulls_last(rows_of):
    first, second, *rest = rows_of("sales_by_country")
    assert {first, second} == {("Germany", 50), ("United States", 50)}
    assert rest == [(None, 7), ("chile", None)]
    assert rows_of("revenue_by_category") == [(None, 60), ("Camp", 47)]
    assert rows_of("monthly_sales") == [
        (JANUARY, 47),
        (FEBRUARY, None),
        (MARCH, 60),
        (None, 1),
    ]


def test_country_names_sort_by_code_point(rows_of):
    expected = ["Germany", "United States", "United States", "chile", "n/a"]
    assert [country for _, country, _ in rows_of("check_country_names")] == expected


def test_inconsistent_amounts_sort_ascending_with_nulls_last(rows_of):
    amount_cases = [
        (None, 2, 3),
        (7, 2, None),
        (6, 2, 3),
        (7, 0, 0),
        (-6, 2, -3),
        (6, 2, -3),
        (7, 2, 0),
    ]
    lines = [("O", "P1", 5, 0, 0, 0, *amounts) for amounts in amount_cases * 2]
    violations = rows_of("check_sales_amounts", crm_sales_details=lines)
    assert [row[1:] for row in violations if row[0] == "bronze"] == [
        (6, 2, -3, 6, 3.0),
        (7, 0, 0, 0, None),
        (7, 2, 0, 0, 3.5),
        (7, 2, None, 7, 3.5),
        (None, 2, 3, 6, 3.0),
    ]


def test_cube_counts_duplicated_order_once(rows_of):
    cube = rows_of("sales_summary_cube")
    expected = [
        (7, None, None, None, 7, 5, 8, 108),
        (3, 2024, None, None, 6, 4, 7, 107),
        (3, None, None, None, 1, 1, 1, 1),
        (6, None, None, "Camp", 4, 3, 5, 47),
        (6, None, None, None, 3, 2, 3, 61),
    ]
    assert_same_rows((row for row in cube if row[0] in (3, 6, 7)), expected)
    assert (0, 2024, "chile", "Camp", 1, 1, 0, 0) in cube


def test_order_line_is_open_through_day_before_shipping(rows_of):
    expected = [
        (date(2024, 1, 30), 1, 20, 0),
        (date(2024, 1, 31), 2, 27, 0),
        (FEBRUARY, 1, 20, 1),
    ]
    assert_same_rows(rows_of("open_order_backlog"), expected)


def test_cohort_retention_uses_calendar_months(rows_of):
    expected = [
        (JANUARY, 0, 2, 2, 1.0, 27),
        (JANUARY, 2, 1, 2, 0.5, 30),
        (FEBRUARY, 0, 1, 1, 1.0, 0),
    ]
    assert_same_rows(rows_of("cohort_retention"), expected)


def test_date_check_bounds_are_inclusive(rows_of):
    birth_dates = [
        date(1923, 12, 31),
        date(1924, 1, 1),
        date(2025, 4, 1),
        date(2025, 4, 2),
        None,
    ]
    violations = rows_of(
        "check_birth_dates", erp_cust_az12=[("K5", day, "F") for day in birth_dates]
    )
    assert_same_rows(
        violations, [("bronze", birth_dates[0]), ("bronze", birth_dates[3])]
    )

    raw_dates = [18991231, 19000101, 20500101, 20500102, 0, None]
    lines = [
        (str(raw_date), "P1", 5, raw_date, 0, 0, 1, 1, 1) for raw_date in raw_dates
    ]
    violations = rows_of("check_sales_order_dates", crm_sales_details=lines)
    expected_bronze = [
        ("bronze", str(day), "P1", day or None) for day in (18991231, 20500102, 0)
    ]
    expected_silver = [("silver", str(day), "P1", None) for day in (0, None)]
    assert_same_rows(violations, expected_bronze + expected_silver)
