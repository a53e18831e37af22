"""Tests that fingerprints match for equal tables and differ when the data changes."""

from smelthouse.quality.fingerprints import compute_fingerprints
from smelthouse.quality.jobs import table_fingerprints
from tests.support import assert_same_rows, create_df

ROWS = [("a", None), ("a", None), ("ab", "c"), (None, None)]


def fingerprint_by_table(tables):
    return dict(
        compute_fingerprints(any=tables).select("table_name", "fingerprint").collect()
    )


def test_fingerprint_ignores_ordering_and_audit_columns(spark):
    df = create_df(spark, ROWS, "x string, y string")
    tables = {
        "plain": df,
        "reordered": create_df(spark, ROWS[::-1], "x string, y string")
        .repartition(3)
        .select("y", "x"),
        "stamped": df.selectExpr("*", "now() AS dwh_load_date"),
    }
    assert len(set(fingerprint_by_table(tables).values())) == 1


def test_fingerprint_detects_row_changes(spark):
    variants = {
        "plain": ROWS,
        "empty": [],
        "without both copies": ROWS[2:],
        "without the nulls": ROWS[:3],
        "null moved": [(None, "a"), *ROWS[1:]],
        "null emptied": [("a", ""), *ROWS[1:]],
        "letter moved": [*ROWS[:2], ("a", "bc"), ROWS[3]],
    }
    tables = {
        name: create_df(spark, rows, "x string, y string")
        for name, rows in variants.items()
    }
    assert len(set(fingerprint_by_table(tables).values())) == len(variants)


def test_table_fingerprints_include_empty_tables(spark, empty_folder):
    assert_same_rows(
        table_fingerprints(spark, empty_folder).select("row_count"), [(0,)] * 15
    )
