"""Sales cube by year, country and category, with all subtotals, for dashboards.

Distinct order counts are not additive across cells, and Spark's built-in ``cube`` computes them by
shuffling every order once per grouping level. Instead, this module flags exactly one cell per order
in each subtotal. The flag counts are additive, so only the small per-cell aggregates are rolled up.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    posexplode,
    row_number,
    year,
)

from smelthouse.functions.totals import sum_or_zero
from smelthouse.plans.star import Star

# Bit set in ``level`` (the grouping ID) when the dimension is rolled up.
_DIMENSION_BITS = {"order_year": 4, "country": 2, "category": 1}
_GRAND_TOTAL_LEVEL = sum(_DIMENSION_BITS.values())

_MEASURES = ("line_count", "total_quantity", "total_sales")


def build_summary_cube(star: Star) -> DataFrame:
    """Aggregate line count, order count, quantity and sales for every grouping set.

    ``level`` distinguishes subtotal rows from rows whose dimension value is null.
    """
    order_cells = (
        star.lines(
            "order_date",
            "country",
            "category",
            "order_number",
            "quantity",
            "sales_amount",
        )
        .withColumn("order_year", year("order_date"))
        .groupBy("order_number", *_DIMENSION_BITS)
        .agg(
            count("*").alias("line_count"),
            sum_or_zero("quantity").alias("total_quantity"),
            sum_or_zero("sales_amount").alias("total_sales"),
        )
    )
    flag_cols = {
        f"credit_{level}": flag for level, flag in enumerate(_first_order_cell_flags())
    }
    measure_sums = [F.sum(name).alias(name) for name in _MEASURES]
    masked_dims = {
        dim: expr(f"IF(level & {bit} = 0, {dim}, NULL)")
        for dim, bit in _DIMENSION_BITS.items()
    }
    return (
        order_cells.withColumns(flag_cols)
        .groupBy(*_DIMENSION_BITS)
        .agg(*measure_sums, array(*map(count_if, flag_cols)).alias("orders_by_level"))
        .select("*", posexplode("orders_by_level").alias("level", "orders"))
        .withColumns(masked_dims)
        .groupBy("level", *_DIMENSION_BITS)
        .agg(*measure_sums, F.sum("orders").alias("order_count"))
        .select(
            "level",
            *_DIMENSION_BITS,
            "line_count",
            "order_count",
            "total_quantity",
            "total_sales",
        )
    )


def _first_order_cell_flags() -> list[Column]:
    """Return one boolean column per level, flagging each order's first cell in each subtotal.

    Every grouping set is a prefix of a rotation of the dimensions, so three sorts cover all eight
    levels. Each window partition holds one order's cells, so its size is bounded by the size of
    the cube, however many lines the order has.
    """
    dims, flags_by_level = list(_DIMENSION_BITS), {}
    for offset in range(len(dims)):
        rotation = dims[offset:] + dims[:offset]
        order_window = Window.partitionBy("order_number").orderBy(*rotation)
        level, is_group_start = _GRAND_TOTAL_LEVEL, row_number().over(order_window) == 1
        for dim in rotation:
            flags_by_level.setdefault(level, is_group_start)
            level -= _DIMENSION_BITS[dim]
            is_group_start |= ~col(dim).eqNullSafe(lag(dim).over(order_window))
    has_order = isnotnull("order_number")
    return [
        has_order,
        *(
            has_order & flags_by_level[level]
            for level in range(1, _GRAND_TOTAL_LEVEL + 1)
        ),
    ]
