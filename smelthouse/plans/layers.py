"""Access to a layer's tables by name, read from a warehouse or derived from a data directory."""

from collections.abc import Callable, Iterator, Mapping
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from smelthouse.operators.frames import drop_audit_columns
from smelthouse.operators.joins import fits_broadcast
from smelthouse.plans.silver import to_silver
from smelthouse.schemas import CUSTOMERS, SOURCES
from smelthouse.sources.tables import DEFAULT_RUN_DATE, read_table
from smelthouse.storage.scratch import materialize
from smelthouse.storage.warehouse import Warehouse


class Layer(Mapping[str, DataFrame]):
    """Lazy mapping of the six bronze or silver tables. Each is opened once, on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SOURCES:
            raise KeyError(name)
        return self._open_table(name)

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCES)

    def __len__(self) -> int:
        return len(SOURCES)


def read_stored_layer(warehouse: Warehouse, layer: str) -> Layer:
    """Read the stored bronze or silver tables, without their audit columns."""
    return Layer(lambda name: drop_audit_columns(warehouse.read(layer, name)))


def get_missing_tables(
    warehouse: Warehouse, layer: str, tables: Mapping[str, DataFrame], *names: str
) -> dict[str, DataFrame]:
    """Return the named ``tables`` (all by default) that don't exist in the warehouse layer yet."""
    return {
        n: tables[n] for n in names or tables if not warehouse.table(layer, n).exists()
    }


def read_raw_layer(spark: SparkSession, data_dir: str) -> Layer:
    """Read the source tables in ``data_dir``, which match the bronze schemas."""
    return Layer(partial(read_table, spark, data_dir))


def build_cleaned_layer(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> Layer:
    """Build the silver tables on the fly from the source tables in ``data_dir``."""
    return Layer(
        lambda name: to_silver(name, read_table(spark, data_dir, name), run_date)
    )


def build_cleaned_layer_for_joins(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> Layer:
    """Like :func:`build_cleaned_layer`, but materialize a customer table too large to broadcast.

    Non-broadcast joins rescan their input to detect hot keys, which would otherwise repeat the
    deduplication.
    """
    silver = build_cleaned_layer(spark, data_dir, run_date)

    def open_table(name: str) -> DataFrame:
        should_materialize = name == CUSTOMERS and not fits_broadcast(silver[name])
        return materialize(silver[name]) if should_materialize else silver[name]

    return Layer(open_table)
