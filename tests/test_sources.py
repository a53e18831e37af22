"""Tests for reading extracts and landing files, using synthetic edge cases and corrupt files."""

import csv
import io
from datetime import date

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from smelthouse.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, SOURCES
from smelthouse.sources.text_lines import read_landing_folder
from tests.support import assert_same_rows

SCHEMA = SOURCES[DEMOGRAPHICS]
SINGLE_LINE_TEXTS = [
    "a,b",
    '"',
    '""',
    'x"y',
    "\\",
    'a\\"b',
    " a ",
    "\t",
    "#x",
    "null",
    "\\N",
    "é𠮷",
]
SINGLE_LINE_TEXTS += ["\0a\0", "\uffff"]
MULTILINE_TEXTS = [
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "\r\n\r\n",
    '"\r\n"',
    'a\r\n,"x",\r\nb',
]
ALL_TEXTS = SINGLE_LINE_TEXTS + MULTILINE_TEXTS


@pytest.fixture(scope="module")
def splitting_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    session.conf.set("spark.sql.files.openCostInBytes", "10")
    return session


def test_line_numbers_are_continuous_across_file_splits(splitting_spark, tmp_path):
    files = {
        "a/day 1/x+y%.csv": [f"line {n}\r" if n % 5 else "" for n in range(1, 120)],
        "b/z.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text("\n".join(lines) + "\n", newline="")
    expected = [
        (name, n, line) for name in files for n, line in enumerate(files[name], 1)
    ]
    assert_same_rows(read_landing_folder(splitting_spark, str(tmp_path)), expected)
