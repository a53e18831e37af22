"""Tests that streaming jobs handle out-of-order rows and micro-batch replay.

Each stream writes its second batch and then fails before committing it to the checkpoint, so
that batch is replayed on restart. All names are fictional.
"""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from smelthouse import schemas
from smelthouse.landing.ingest import LEDGER_TABLE
from smelthouse.operators.frames import drop_audit_columns
from smelthouse.operators.joins import fits_broadcast
from smelthouse.streaming import customers, landing, runtime, sales, totals
from smelthouse.streaming.runtime import watch_deliveries
from tests.support import (
    assert_same_rows,
    inject_write_failure,
    make_landing_lines,
    create_df,
)

MONDAY, TUESDAY, FRIDAY = (datetime(2025, 1, day, 6) for day in (6, 7, 10))


def make_order_line(order_number, loaded_at, day=20250102, amount=10, customer=1):
    return (
        order_number,
        "P1",
        customer,
        day,
        20250301,
        None,
        amount,
        1,
        amount,
        loaded_at,
    )


def make_customer_record(customer, first_name, create_date, loaded_at):
    return (customer, "K", first_name, None, "s", None, create_date, loaded_at)


@pytest.fixture
def feed(spark, warehouse, tmp_path, monkeypatch):
    """Run a job over three batches per input, injecting a failure after the second is written."""

    def run_job(start_query, failing_table, **batches_by_table):
        def write_input_batch(batch_id):
            for table, batches in batches_by_table.items():
                folder = tmp_path / table / str(batch_id)
                create_df(spark, batches[batch_id], table).write.parquet(str(folder))

        def process_available():
            streams = [
                watch_deliveries(spark, str(tmp_path / table), table)
                for table in batches_by_table
            ]
            query = start_query(warehouse, *streams)
            try:
                query.processAllAvailable()
            finally:
                query.stop()

        write_input_batch(0)
        process_available()
        write_input_batch(1)
        with monkeypatch.context() as patch:
            inject_write_failure(patch, failing_table[1], after_writing=True)
            with pytest.raises(StreamingQueryException, match="made-up outage"):
                process_available()
        write_input_batch(2)
        process_available()
        return drop_audit_columns(warehouse.read(*failing_table))

    return run_job


def test_compaction_is_idempotent_on_batch_replay(spark, warehouse, monkeypatch):
    monkeypatch.setattr(runtime, "COMPACT_EVERY", 3)
    table = warehouse.table("bronze", "numbers")
    for batch_id in (0, 1, 2, 3, 3, 4):
        runtime.append_batch(table, spark.range(batch_id, batch_id + 1), batch_id)
    assert_same_rows(spark.table(table.name), [(0, 2), (1, 2), (2, 2), (3, 3), (4, 4)])
    assert len(table.data_folders()) == 3


def test_micro_batch_has_size_estimate_for_broadcast_joins(spark, warehouse, tmp_path):
    table = schemas.SALES_DELIVERIES
    broadcast_flags = []
    create_df(spark, [make_order_line("O1", MONDAY)], table).write.parquet(
        str(tmp_path / "monday")
    )
    stream = watch_deliveries(spark, str(tmp_path), table)
    query = runtime.start_job(
        warehouse,
        "sizes",
        stream,
        lambda batch_df, _: broadcast_flags.append(fits_broadcast(batch_df)),
    )
    query.processAllAvailable()
    query.stop()
    assert broadcast_flags == [True]


def test_deduplicates_order_lines_into_bronze(feed):
    nulls = (None,) * 9
    batches = [
        [
            make_order_line("O1", FRIDAY),
            make_order_line("O1", FRIDAY),
            (*nulls, MONDAY),
        ],
        [
            make_order_line("O1", MONDAY),
            make_order_line("O1", MONDAY, amount=11),
            make_order_line("O2", MONDAY),
        ],
        [make_order_line("O2", TUESDAY), (*nulls, FRIDAY)],
    ]
    result_df = feed(
        sales.start_deduplication, sales.DISTINCT_LINES, crm_sales_delta=batches
    )
    expected = [
        make_order_line("O1", None),
        make_order_line("O1", None, amount=11),
        make_order_line("O2", None),
        (*nulls, None),
    ]
    assert_same_rows(result_df, [row[:9] for row in expected])


def test_fact_load_appends_every_order_line_with_surrogate_keys(spark, warehouse, feed):
    customers_df = create_df(
        spark, [(1, 1), (2, 1)], "customer_key long, customer_id long"
    )
    warehouse.table("gold", schemas.DIM_CUSTOMERS).replace(customers_df)
    products_df = create_df(
        spark, [(7, "P1")], "product_key long, product_number string"
    )
    warehouse.table("gold", schemas.DIM_PRODUCTS).replace(products_df)
    batches = [
        [make_order_line("O1", FRIDAY)],
        [make_order_line("O2", MONDAY, customer=9)] * 2,
        [],
    ]
    result_df = feed(
        sales.start_fact_load, sales.STREAMED_FACT, crm_sales_delta=batches
    )
    assert_same_rows(
        result_df.select("order_number", "product_key", "customer_key", "load_day"),
        [("O1", 7, 1, FRIDAY.date()), ("O1", 7, 2, FRIDAY.date())]
        + [("O2", 7, None, MONDAY.date())] * 2,
    )


@pytest.mark.parametrize("failing", [totals.JOURNAL, totals.MONTHLY_TOTALS])
def test_correction_retracts_previous_amount_from_original_month(
    warehouse, feed, failing
):
    batches = [
        [
            make_order_line("O1", MONDAY, 20241105),
            make_order_line("O2", FRIDAY, 0, None),
            make_order_line(None, MONDAY),
        ],
        [
            make_order_line("O1", TUESDAY, 20241205, 12),
            make_order_line("O2", MONDAY),
            make_order_line("O3", MONDAY, 20241206, 9),
        ],
        [
            make_order_line("O3", MONDAY, 20241206, 5),
            make_order_line("O1", MONDAY, 20241105),
        ],
    ]
    feed(totals.start_monthly_totals, failing, crm_sales_delta=batches)
    result_df = drop_audit_columns(warehouse.read(*totals.MONTHLY_TOTALS))
    assert_same_rows(result_df, [(date(2024, 12, 1), 2, 17), (None, 1, None)])


def test_monthly_total_is_null_when_only_amount_is_retracted(feed):
    batches = [
        [],
        [make_order_line("O1", MONDAY)],
        [make_order_line("O1", TUESDAY, amount=None)],
    ]
    result_df = feed(
        totals.start_monthly_totals, totals.MONTHLY_TOTALS, crm_sales_delta=batches
    )
    assert_same_rows(result_df, [(date(2025, 1, 1), 1, None)])


def test_quality_issues_are_counted_per_load_day(feed):
    batches = [
        [make_order_line("O1", MONDAY)] * 9,
        [
            make_order_line("O2", MONDAY, amount=None),
            make_order_line("O3", FRIDAY, day=0),
        ],
        [
            make_order_line("O4", FRIDAY, day=20990101, amount=None),
            make_order_line("O5", FRIDAY, day=None),
        ],
    ]
    result_df = feed(
        sales.start_quality_monitor, sales.DAILY_QUALITY_ISSUES, crm_sales_delta=batches
    )
    expected = [(MONDAY.date(), 10, 0, 0, 1, False), (FRIDAY.date(), 3, 2, 1, 1, True)]
    assert_same_rows(result_df, expected)


def test_customer_upsert_keeps_latest_record_regardless_of_arrival_order(feed):
    old_date = date(2020, 1, 1)
    new_date = date(2024, 1, 1)
    batches = [
        [
            make_customer_record(1, " Ada", new_date, MONDAY),
            make_customer_record(2, "Ida", None, FRIDAY),
            make_customer_record(3, "Ola", old_date, MONDAY),
        ],
        [
            make_customer_record(1, "Stale", old_date, FRIDAY),
            make_customer_record(2, "Early", None, MONDAY),
            make_customer_record(None, "", new_date, MONDAY),
        ],
        [make_customer_record(2, "Eva", None, FRIDAY)],
    ]
    table = customers.CURRENT_CUSTOMERS
    result_df = feed(customers.start_customer_upsert, table, crm_cust_delta=batches)
    assert_same_rows(
        result_df.select(
            "cst_id", "cst_firstname", "cst_marital_status", "records_seen"
        ),
        [(1, "Ada", "Single", 2), (2, "Eva", "Single", 3), (3, "Ola", "Single", 1)],
    )


def test_order_lines_are_held_for_late_arriving_customers_across_restarts(
    spark, warehouse, feed
):
    known_customers_df = create_df(spark, [(1,), (None,)], "cst_id long")
    feed(
        partial(
            customers.start_late_customer_match, known_customers=known_customers_df
        ),
        customers.HELD_LINES,
        crm_sales_delta=[
            [
                make_order_line(f"O{customer}", TUESDAY, customer=customer)
                for customer in (None, 1, 2, 3, 4)
            ],
            [
                make_order_line("O5", TUESDAY, customer=2),
                make_order_line("O6", TUESDAY, customer=4),
            ],
            [],
        ],
        crm_cust_delta=[
            [],
            [
                make_customer_record(2, "", None, FRIDAY),
                make_customer_record(3, "", None, FRIDAY),
            ],
            [make_customer_record(3, "", None, TUESDAY)],
        ],
    )
    assert_same_rows(
        customers.get_held_line_status(warehouse).select(
            "sls_ord_num", "customer_day", "status"
        ),
        [
            ("O2", FRIDAY.date(), "released"),
            ("O5", FRIDAY.date(), "released"),
            ("O3", TUESDAY.date(), "ready"),
            ("O4", None, "waiting"),
            ("O6", None, "waiting"),
        ],
    )
    held_df = warehouse.read(*customers.HELD_LINES).select(
        "sls_ord_num", customers.RELEASED_IN
    )
    assert_same_rows(
        held_df, [("O2", 1), ("O5", 1), ("O3", 1), ("O4", None), ("O6", None)]
    )


def test_redelivered_file_is_ingested_only_once(warehouse, feed):
    location_lines = make_landing_lines(erp_loc_a101="cid,cntry\nK1,DE\n\nK2")
    batches = [make_landing_lines(erp_cust_az12="cid"), location_lines, location_lines]
    ledger_df = feed(
        landing.start_line_ingest, ("audit", LEDGER_TABLE), landing_lines=batches
    )
    expected = [(schemas.DEMOGRAPHICS, 0, 0, 0), (schemas.LOCATIONS, 1, 1, 1)]
    assert_same_rows(ledger_df.drop("file_path"), expected)
    assert_same_rows(
        warehouse.read("bronze", schemas.LOCATIONS).select("cid"), [("K1",)]
    )


def test_files_are_ingested_from_landing_folder(warehouse, tmp_path):
    for day in ("day 1", "day 2"):
        (tmp_path / schemas.LOCATIONS / day).mkdir(parents=True)
        (tmp_path / schemas.LOCATIONS / day / "a.csv").write_text(
            f"CID,CNTRY\r\n{day},DE\r\n"
        )
        query = landing.start_folder_ingest(warehouse, str(tmp_path))
        query.processAllAvailable()
        query.stop()
    result_df = warehouse.read("bronze", schemas.LOCATIONS)
    assert_same_rows(
        result_df.select("cid", "cntry", "dwh_file_path", "dwh_line_no"),
        [
            (day, "DE", f"{schemas.LOCATIONS}/{day}/a.csv", 2)
            for day in ("day 1", "day 2")
        ],
    )
