"""Query interface to the star schema for reports, checks and models."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from smelthouse import schemas
from smelthouse.concurrency import run_concurrently
from smelthouse.functions.dates import month_start
from smelthouse.operators.frames import prevent_inlining
from smelthouse.operators.joins import fits_broadcast, lookup
from smelthouse.plans import gold
from smelthouse.plans.gold import (
    CUSTOMER_DIMENSION,
    DIMENSIONS,
    PRODUCT_DIMENSION,
    Dimension,
)
from smelthouse.plans.layers import build_cleaned_layer_for_joins
from smelthouse.sources.tables import DEFAULT_RUN_DATE
from smelthouse.storage.scratch import materialize
from smelthouse.storage.warehouse import Warehouse

# Number of identical dimension rows represented by one row of a deduplicated join table.
_MATCH_COUNT_COLUMN = "_copies_in_dimension"

# Order date range as (inclusive start, exclusive end); None means unbounded.
Period = tuple[Column | None, Column | None]


class StaleFactError(RuntimeError):
    """Raised when the fact's surrogate keys reference dimensions that have since been replaced."""


def require_matching_keys(warehouse: Warehouse) -> None:
    """Raise :class:`StaleFactError` if surrogate keys were reassigned after the fact was built."""
    fact_run_id = warehouse.table("gold", schemas.FACT_SALES).run_id()
    if fact_run_id and gold.get_dimension_run_id(warehouse) not in (None, fact_run_id):
        raise StaleFactError(
            "the dimensions were renumbered after the fact; load gold again"
        )


class _JoinSpec(NamedTuple):
    """A table to join to the fact table, and its join key."""

    key: str
    table: DataFrame


class Star(ABC):
    """Base class for querying the two dimensions and the fact table joined to their attributes."""

    @abstractmethod
    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return all rows and columns of a dimension."""

    @property
    def customers(self) -> DataFrame:
        """The customer dimension."""
        return self.dimension(CUSTOMER_DIMENSION)

    @property
    def products(self) -> DataFrame:
        """The product dimension."""
        return self.dimension(PRODUCT_DIMENSION)

    def tables(self) -> dict[str, DataFrame]:
        """Return the three gold tables, keyed by name."""
        dimensions = {
            dimension.table: self.dimension(dimension) for dimension in DIMENSIONS
        }
        return dimensions | {schemas.FACT_SALES: self.lines(*gold.FACT_COLUMNS)}

    def lines(self, *columns: str, ordered: Period = (None, None)) -> DataFrame:
        """Return one row per fact row, with the requested fact and dimension columns.

        Dimension columns are null for unmatched rows. ``has_customer`` and ``has_product`` are
        true for matched rows. The derived ``order_month`` column can also be selected.

        ``ordered`` filters by order date range before any shuffle. Filtering the result instead
        would not, because Spark can't push a predicate down through a salted join.
        """
        joins = self._links(columns, counted=False)
        fact_df = self._narrow_fact(columns, joins, ordered)
        lines_df = self._ready_to_filter(fact_df)
        for join_key, lookup_df in joins:
            lines_df = lookup(lines_df, lookup_df, join_key, keys_like=fact_df)
        return lines_df.selectExpr(*columns)

    def sums(self, measure: str, *group_cols: str) -> DataFrame:
        """Sum a fact column by ``group_cols``, which accepts the same columns as :meth:`lines`.

        Lines are pre-aggregated by join key before joining a dimension that is too large to
        broadcast, to avoid shuffling every line.
        """
        joins = self._links(group_cols, counted=True)
        joins.sort(
            key=lambda spec: (not fits_broadcast(spec.table), len(spec.table.columns))
        )
        fact_df = self._narrow_fact([measure, *group_cols], joins)
        lines_df = self._ready_to_filter(fact_df)
        total = F.sum(measure).alias(measure)
        for spec in joins:
            if spec is joins[-1] and not fits_broadcast(spec.table):
                preaggregated_df = lines_df.groupBy(
                    _get_requested_columns(lines_df, [spec.key, *group_cols])
                ).agg(total)
                lines_df = preaggregated_df.join(spec.table, spec.key, "left")
            else:
                lines_df = lookup(
                    lines_df, spec.table, spec.key, keys_like=fact_df, hot_in="rows"
                )
            if _MATCH_COUNT_COLUMN in spec.table.columns:
                weighted_measure = expr(
                    f"{measure} * coalesce({_MATCH_COUNT_COLUMN}, 1)"
                )
                lines_df = lines_df.withColumn(measure, weighted_measure).drop(
                    _MATCH_COUNT_COLUMN
                )
        return lines_df.groupBy(*group_cols).agg(total)

    @abstractmethod
    def _fact(self, ordered: Period) -> DataFrame:
        """Return the fact rows to join. Rows outside the ``ordered`` range may be pruned."""

    @abstractmethod
    def _links(self, columns: Collection[str], counted: bool) -> list[_JoinSpec]:
        """Return the joins needed for ``columns``.

        If ``counted``, duplicate rows may be collapsed into one row with a match count.
        """

    def _narrow_fact(
        self,
        columns: Collection[str],
        joins: list[_JoinSpec],
        ordered: Period = (None, None),
    ) -> DataFrame:
        fact_df = self._fact(ordered).filter(_is_in_period(col("order_date"), *ordered))
        fact_df = fact_df.withColumn("order_month", month_start("order_date"))
        return fact_df.selectExpr(
            *_get_requested_columns(fact_df, [*columns, *(spec.key for spec in joins)])
        )

    def _ready_to_filter(self, fact_df: DataFrame) -> DataFrame:
        return fact_df


class StoredStar(Star):
    """Star schema backed by stored gold tables. Only joins dimensions whose columns are used."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = tables

    @classmethod
    def of_warehouse(cls, warehouse: Warehouse) -> "StoredStar":
        """Read the warehouse's current star schema, failing if it is only partially reloaded."""
        require_matching_keys(warehouse)
        return cls({name: warehouse.read("gold", name) for name in schemas.GOLD})

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self._tables[dimension.table].selectExpr(*dimension.columns)

    def _fact(self, ordered: Period) -> DataFrame:
        fact_df = self._tables[schemas.FACT_SALES]
        partition_col = col(gold.MONTH_PARTITION)
        if gold.MONTH_PARTITION not in fact_df.columns:
            return fact_df
        start, end_exclusive = ordered
        first_month = None if start is None else month_start(start)
        return fact_df.filter(
            partition_col.isNull()
            | _is_in_period(partition_col, first_month, end_exclusive)
        )

    def _links(self, columns: Collection[str], counted: bool) -> list[_JoinSpec]:
        joins = []
        for dimension in DIMENSIONS:
            join_key = dimension.surrogate_key
            if attributes := [
                name
                for name in _get_requested_attributes(dimension, columns)
                if name != join_key
            ]:
                dimension_df = self.dimension(dimension).withColumn(
                    dimension.found_flag, lit(True)
                )
                joins.append(
                    _JoinSpec(join_key, dimension_df.selectExpr(join_key, *attributes))
                )
        return joins


class LiveStar(Star):
    """Star schema computed directly from silver, for queries that don't need stored gold tables.

    Attributes are looked up by business key, so order lines are joined once per dimension instead
    of twice. A dimension is only sorted and assigned surrogate keys if those keys are used, but it
    is always joined, because duplicate business keys fan out the lines.
    """

    def __init__(self, silver: gold.Silver):
        self._silver = silver
        self._numbered: dict[Dimension, DataFrame] = {}

    @classmethod
    def of_folder(
        cls, spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
    ) -> "LiveStar":
        """Build the star schema that a full load of ``data_dir`` would produce."""
        return cls(build_cleaned_layer_for_joins(spark, data_dir, run_date))

    def dimension(self, dimension: Dimension) -> DataFrame:
        if dimension not in self._numbered:
            self._numbered[dimension] = dimension.build(self._silver)
        return self._numbered[dimension]

    def _fact(self, ordered: Period) -> DataFrame:
        return gold.to_order_lines(self._silver[schemas.SALES])

    def _ready_to_filter(self, fact_df: DataFrame) -> DataFrame:
        """Prevent date parsing from being inlined into each filter.

        Inlining would make the generated method too large for the JVM's JIT compiler.
        """
        for field in fact_df.schema:
            if field.dataType == schemas.DATE:
                fact_df = fact_df.withColumn(
                    field.name, prevent_inlining(col(field.name))
                )
        return fact_df

    def _links(self, columns: Collection[str], counted: bool) -> list[_JoinSpec]:
        builders = [
            partial(self._link, dimension, columns, counted) for dimension in DIMENSIONS
        ]
        return run_concurrently(self._silver[schemas.SALES].sparkSession, builders)

    def _link(
        self, dimension: Dimension, columns: Collection[str], counted: bool
    ) -> _JoinSpec:
        join_key = dimension.line_key
        attributes = _get_requested_attributes(dimension, columns)
        has_surrogate_keys = (
            dimension.surrogate_key in attributes or dimension in self._numbered
        )
        dimension_df = (
            self.dimension(dimension)
            if has_surrogate_keys
            else dimension.rows(self._silver)
        )
        lookup_df = dimension_df.withColumn(dimension.found_flag, lit(True)).selectExpr(
            f"{dimension.business_key} AS {join_key}", *attributes
        )
        if counted:
            lookup_df = lookup_df.groupBy(join_key, *attributes).agg(
                count("*").alias(_MATCH_COUNT_COLUMN)
            )
            # Without attributes, only the few duplicate keys that cause fan-out affect the result.
            lookup_df = (
                lookup_df
                if attributes
                else lookup_df.filter(f"{_MATCH_COUNT_COLUMN} > 1")
            )
        return _JoinSpec(
            join_key,
            lookup_df if has_surrogate_keys and not counted else materialize(lookup_df),
        )


def _is_in_period(
    date_col: Column, start: Column | None, end_exclusive: Column | None
) -> Column:
    is_on_or_after_start = lit(True) if start is None else date_col >= start
    return (
        is_on_or_after_start
        if end_exclusive is None
        else is_on_or_after_start & (date_col < end_exclusive)
    )


def _get_requested_attributes(
    dimension: Dimension, requested: Collection[str]
) -> list[str]:
    return [
        name for name in (*dimension.columns, dimension.found_flag) if name in requested
    ]


def _get_requested_columns(df: DataFrame, requested: Collection[str]) -> list[str]:
    return [name for name in df.columns if name in requested]
