"""Tests for landing file validation, ingestion and layout detection. All files and defects are synthetic."""

import csv
import io
import json
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import to_json

from smelthouse import schemas
from smelthouse.landing.autoload import (
    EXTRA_FIELDS,
    UNKNOWN_SOURCES,
    load_with_detected_layouts,
)
from smelthouse.landing.ingest import LEDGER_TABLE, QUARANTINE_TABLE, ingest_files
from smelthouse.landing.jobs import landing_autodetect_load
from smelthouse.landing.validation import count_lines_by_verdict, validate_lines
from smelthouse.operators.frames import drop_audit_columns
from smelthouse.plans.silver import to_silver
from smelthouse.sources.tables import read_table
from tests.odd_rows import BYTE_ORDER_MARK
from tests.support import (
    assert_same_rows,
    inject_write_failure,
    make_landing_lines,
    create_df,
    sample_folder,
)


def create_landing_df(spark, **files):
    return create_df(spark, make_landing_lines(**files), schemas.LANDING_LINES)


def bronze(warehouse, table):
    return drop_audit_columns(warehouse.read("bronze", table))


def test_validation_assigns_first_matching_verdict(spark):
    verdicts = {
        f"{BYTE_ORDER_MARK}GEN,note,BDATE,bdate\r": "header_line",
        'F,"a,""b""",2000-02-29,not a date\r': "accepted",
        ',,"",': "accepted",
        "\r": "empty",
        'F,"open,2000-02-30': "quoting",
        "F,,2000-02-30": "field_count",
        "F,,2001-02-29,": "type",
        "F,, 2000-02-29,": "type",
    }
    lines_df = create_landing_df(
        spark, erp_cust_az12="\n".join(verdicts), other="cid\nK1"
    )
    expected = [*verdicts.items(), ("cid", "header_line"), ("K1", "header")]
    assert_same_rows(validate_lines(lines_df).select("line_text", "verdict"), expected)


def test_ingestion_is_idempotent_after_ledger_write_failure(
    spark, warehouse, monkeypatch
):
    locations_csv = "CNTRY,CID\nDE,K-1\nDE,K-1\nbroken"
    with monkeypatch.context() as patch:
        inject_write_failure(patch, LEDGER_TABLE)
        with pytest.raises(OSError):
            ingest_files(
                warehouse, create_landing_df(spark, erp_loc_a101=locations_csv)
            )
    ingest_files(warehouse, create_landing_df(spark, erp_loc_a101=locations_csv))
    ingest_files(
        warehouse,
        create_landing_df(spark, erp_loc_a101=locations_csv, erp_cust_az12="cid\nK2"),
    )

    assert_same_rows(bronze(warehouse, schemas.LOCATIONS), [("K-1", "DE")] * 2)
    assert_same_rows(bronze(warehouse, schemas.DEMOGRAPHICS), [("K2", None, None)])
    quarantined_df = warehouse.read("audit", QUARANTINE_TABLE).select(
        "line_no", "reason", "line_text"
    )
    assert_same_rows(quarantined_df, [(4, "field_count", "broken")])


def test_autodetect_loads_all_layout_combinations(spark, warehouse):
    rows = [
        (f"K{n}", date(1980 + n, n % 12 + 1, n + 1), "a,b;c|d\te" if n == 3 else "F")
        for n in range(20)
    ]
    date_formats = {
        "yyyy-mm-dd": "%Y-%m-%d",
        "dd.mm.yyyy": "%d.%m.%Y",
        "mm/dd/yyyy": "%m/%d/%Y",
    }
    layouts = list(product(",;\t|", "\"'", [True, False], date_formats))
    lines = []
    for file_index, (delimiter, quote, has_header, date_format) in enumerate(layouts):
        buffer = io.StringIO()
        writer = csv.writer(buffer, delimiter=delimiter, quotechar=quote)
        writer.writerows([("CID", "BDATE", "GEN")] * has_header)
        for cid, birth_date, gen in rows:
            writer.writerow((cid, birth_date.strftime(date_formats[date_format]), gen))
        path = f"{schemas.DEMOGRAPHICS}/{file_index}.csv"
        lines += [
            (path, n, line)
            for n, line in enumerate(buffer.getvalue().split("\n")[:-1], 1)
        ]

    report_df = load_with_detected_layouts(
        warehouse, create_df(spark, lines, schemas.LANDING_LINES)
    )
    assert_same_rows(
        report_df.select(
            "file_path",
            "delimiter",
            "quote",
            "has_header",
            "date_format",
            "detected_columns",
        ),
        [
            (
                f"{schemas.DEMOGRAPHICS}/{file_index}.csv",
                *layout,
                "cid string, bdate date, gen string",
            )
            for file_index, layout in enumerate(layouts)
        ],
    )
    assert_same_rows(bronze(warehouse, schemas.DEMOGRAPHICS), rows * len(layouts))


def test_autodetect_preserves_decimals_and_extra_columns_and_rejects_malformed_lines(
    spark, warehouse
):
    header = "prd_id;prd_cost;checked;checked"
    lines_df = create_landing_df(
        spark,
        crm_prd_info="\n".join(
            [header, "1;4,50;yes;x", "2;7;No;", "", header, "3;4", '4;"5', "x;5;no;"]
        ),
        returns="day,units\n2025-01-02,3",
        erp_loc_a101='CID\nK-1\n"K,2"',
        erp_px_cat_g1v2="",
    )
    report_df = load_with_detected_layouts(warehouse, lines_df)
    assert_same_rows(
        report_df.select(
            "source_table", "loaded_rows", "rejected_lines", "empty_lines"
        ),
        [
            (schemas.PRODUCTS, 2, 4, 1),
            ("returns", 1, 0, 0),
            (schemas.LOCATIONS, 2, 0, 0),
            (schemas.CATEGORIES, 0, 0, 1),
        ],
    )
    costs_df = bronze(warehouse, schemas.PRODUCTS).select("prd_id", "prd_cost")
    assert_same_rows(costs_df, [(1, 4.5), (2, 7.0)])
    assert_same_rows(
        bronze(warehouse, schemas.LOCATIONS), [("K-1", None), ("K,2", None)]
    )
    assert_same_rows(
        warehouse.read("audit", "detected_rejects").select("line_no", "reason"),
        [(5, "repeated_header"), (6, "field_count"), (7, "quoting"), (8, "type")],
    )
    unknown_sources_df = warehouse.read("bronze", UNKNOWN_SOURCES)
    ((extra_fields_json,),) = unknown_sources_df.select(to_json(EXTRA_FIELDS)).collect()
    assert json.loads(extra_fields_json) == {"day": "2025-01-02", "units": 3}


def test_autodetect_preserves_numeric_precision_and_parses_multiline_fields(
    spark, warehouse
):
    large_int = 9007199254740993
    files = [
        ["O1,12.5,1", "O2,7,2.50"],
        [
            f"O3,{large_int},{large_int}",
            '"open,1,1',
            '"O',
            "",
            '4",4,4',
            '"O5',
            '",5,5',
        ],
    ]
    lines = [
        (f"{schemas.SALES}/{file_index}.csv", line_no, line)
        for file_index, body in enumerate(files)
        for line_no, line in enumerate(["sls_ord_num,sls_cust_id,sls_sales", *body], 1)
    ]
    load_with_detected_layouts(
        warehouse, create_df(spark, lines, schemas.LANDING_LINES)
    )
    bronze_df = bronze(warehouse, schemas.SALES)
    columns = ["sls_ord_num", "sls_cust_id", "sls_sales"]
    integer_rows = [("O3", large_int, large_int), ("O\n\n4", 4, 4), ("O5\n", 5, 5)]
    assert dict(bronze_df.dtypes)["sls_cust_id"] == "bigint"
    assert_same_rows(
        bronze_df.select(columns), [("O2", 7, Decimal("2.5")), *integer_rows]
    )
    silver_df = to_silver(schemas.SALES, bronze_df, date.max)
    assert_same_rows(silver_df.select(columns), [("O2", 7, 2), *integer_rows])
    rejects_df = warehouse.read("audit", "detected_rejects").select(
        "line_text", "reason"
    )
    assert_same_rows(rejects_df, [("O1,12.5,1", "type"), ('"open,1,1', "quoting")])


def test_autodetect_line_counts_reconcile_for_edge_case_files(
    shuffling_spark, odd_folder
):
    report_df = landing_autodetect_load(shuffling_spark, odd_folder)
    total_expr = (
        "loaded_rows + rejected_lines + empty_lines + continued_lines + int(has_header)"
    )
    lines_df = read_table(shuffling_spark, odd_folder, schemas.LANDING_LINES)
    assert_same_rows(
        report_df.selectExpr("file_path", total_expr),
        lines_df.groupBy("file_path").count(),
    )


def test_autodetect_loads_sample_files_rejected_by_strict_validation(spark):
    folder = sample_folder("sf0.01")
    strict_counts_df = count_lines_by_verdict(
        validate_lines(read_table(spark, folder, schemas.LANDING_LINES))
    )
    rejected_files_df = strict_counts_df.filter("rejected_lines > loaded_rows").select(
        "file_path"
    )
    recovered_files = (
        landing_autodetect_load(spark, folder)
        .join(rejected_files_df, "file_path")
        .collect()
    )
    assert len(recovered_files) > 5
    assert all(file.loaded_rows > 5 * file.rejected_lines for file in recovered_files)
