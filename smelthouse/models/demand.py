"""Monthly unit demand forecasting per category."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from smelthouse.functions.dates import month_index, month_start
from smelthouse.functions.totals import sum_or_zero
from smelthouse.plans.star import Star
from smelthouse.storage.scratch import materialize


def forecast_demand(
    star: Star, history_start: date | None, cutoff: date, months: int = 6
) -> DataFrame:
    """Forecast units per category for up to 12 ``months`` from ``cutoff``, alongside actuals.

    All months of history are used, including partial years. A least-squares line is fitted across
    years for each calendar month, and the twelve lines sum to the category's trend. Each calendar
    month's mean is then scaled by the trend's growth since the midpoint of its observations.
    ``baseline_units`` is the monthly mean of the last year, included for model evaluation.

    If ``history_start`` is None, history starts after the most recent year-long gap in sales.
    """
    monthly = star.sums("quantity", "category", "order_month")
    monthly = materialize(monthly.dropna(subset=["category", "order_month"]))
    history_start = history_start or _find_history_start(monthly, cutoff)
    history_months = (
        (cutoff.year - history_start.year) * 12 + cutoff.month - history_start.month
    )
    if history_months < 12 or not 1 <= months <= 12:
        raise ValueError(
            "the forecast needs a year of history and reaches a year ahead at most"
        )

    # Month and year offsets are 0 at the cutoff and negative for history. The calendar month at a
    # given horizon has ``n_years`` past observations, centred on the year offset ``mid_year``.
    offset, horizon = col("step"), col("ahead")
    n_years = floor((history_months + horizon) / 12)
    mid_year = -(n_years + 1) / 2
    is_same_month_history = (offset < 0) & (pmod(offset, lit(12)) == horizon)
    history_units = when(is_same_month_history, greatest("quantity", lit(0)))
    calendar_months = (
        monthly.withColumn(
            "step", month_index("order_month") - month_index(lit(cutoff))
        )
        .filter(offset.between(-history_months, months - 1))
        .withColumn("ahead", explode(sequence(lit(0), lit(11))))
        .groupBy("category", "ahead")
        .agg(
            bool_or(offset < 0).alias("has_history"),
            sum_or_zero(when(offset == horizon, col("quantity"))).alias("actual_units"),
            sum_or_zero(when(offset.between(-12, -1), col("quantity"))).alias(
                "last_year"
            ),
            sum_or_zero(history_units).alias("units"),
            sum_or_zero(history_units * (floor(offset / 12) - mid_year)).alias("tilt"),
        )
    )

    category_window = Window.partitionBy("category")
    mean = col("units") / n_years
    s_xy = col("tilt")
    s_xx = n_years * (n_years * n_years - 1) / 12
    trend = F.sum(mean * s_xx - s_xy * mid_year).over(category_window)
    past_trend = trend + F.sum(s_xy).over(category_window) * mid_year
    forecast = greatest(
        when(past_trend > 0, mean * trend / past_trend).otherwise(mean), lit(0.0)
    )
    return (
        calendar_months.withColumn("forecast_units", forecast)
        .filter(col("has_history") & (horizon < months))
        .select(
            "category",
            add_months(month_start(lit(cutoff)), "ahead").alias("month"),
            "actual_units",
            (col("last_year") / 12).alias("baseline_units"),
            "forecast_units",
        )
    )


def _find_history_start(monthly: DataFrame, cutoff: date) -> date:
    """Return the first month after the last gap of over a year, or else the earliest month.

    Months before such a gap are assumed to be mistyped dates. Collecting is safe because the
    number of distinct months is bounded.
    """
    rows = (
        monthly.filter(col("order_month") < cutoff)
        .select("order_month")
        .distinct()
        .collect()
    )
    months = sorted(
        {month for (month,) in rows} | {date(cutoff.year - 1, cutoff.month, 1)}
    )
    return max(
        (b for a, b in pairwise(months) if (b - a).days > 366), default=months[0]
    )
