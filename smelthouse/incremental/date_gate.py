"""Strict daily sales loads: a single invalid date rejects the entire day's delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, to_date

from smelthouse.functions.dates import impossible_date
from smelthouse.plans.silver import clean_sales, with_create_date
from smelthouse.schemas import LOAD_DATE, SALES_DATES
from smelthouse.storage.scratch import materialize
from smelthouse.storage.table import Table

LOAD_DAY = "dwh_load_day"


def load_valid_days(table: Table, deliveries: DataFrame) -> DataFrame:
    """Write cleaned sales for each day with no invalid dates, and return a report for all days.

    All days are validated in one scan before anything is written. Each accepted day overwrites its
    own partition, so reloads are idempotent. A rejected day leaves the table unchanged.
    """
    sales_df = deliveries.withColumn(LOAD_DAY, to_date(LOAD_DATE))
    validation_df = materialize(
        sales_df.withColumn("impossible", least(*map(impossible_date, SALES_DATES)))
        .groupBy(LOAD_DAY)
        .agg(
            count("*").alias("row_count"),
            count("impossible").alias("impossible_rows"),
            F.min("impossible").alias("smallest_impossible"),
        )
        .withColumn("accepted", col("impossible_rows") == 0)
    )
    valid_days = [
        day for (day,) in validation_df.filter("accepted").select(LOAD_DAY).collect()
    ]
    valid_df = sales_df.filter(col(LOAD_DAY).isin(valid_days)).hint(
        "rebalance", LOAD_DAY
    )
    table.replace_partitions(
        with_create_date(clean_sales(valid_df, True)), LOAD_DAY, valid_days
    )

    stored_counts = table.read().groupBy(LOAD_DAY).agg(count("*").alias("stored_rows"))
    report = validation_df.join(stored_counts, LOAD_DAY, "left").fillna(
        0, ["stored_rows"]
    )
    return report.withColumnRenamed(LOAD_DAY, "load_day")
