"""Helpers for overwriting a layer's tables, with timing and error reporting."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from time import perf_counter

from pyspark.sql import DataFrame

from smelthouse.concurrency import run_concurrently
from smelthouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Overwrites a table with a DataFrame and returns the stored rows.
StoreFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableLoad:
    """Result of a table load: the stored rows and the time taken to build and write them."""

    layer: str
    table: str
    rows: DataFrame
    seconds: float


class LoadError(RuntimeError):
    """Raised when a table fails to load. Readers still see its previous contents."""

    def __init__(self, layer: str, table: str, cause: Exception):
        first_line = str(cause).strip().partition("\n")[0]
        super().__init__(f"loading {layer}.{table} failed: {first_line}")
        self.layer = layer
        self.table = table


def replace_tables(
    warehouse: Warehouse,
    layer: str,
    builders: Mapping[str, Callable[[], DataFrame]],
    run_id: str | None = None,
    partition_by: str | None = None,
) -> list[TableLoad]:
    """Overwrite each table with its builder's output, using :func:`write_tables`."""
    writers = {
        name: lambda store, build=build: store(build())
        for name, build in builders.items()
    }
    return write_tables(warehouse, layer, writers, run_id, partition_by)


def write_tables(
    warehouse: Warehouse,
    layer: str,
    writers: Mapping[str, Callable[[StoreFn], DataFrame]],
    run_id: str | None = None,
    partition_by: str | None = None,
) -> list[TableLoad]:
    """Run the table writers concurrently, stopping at the first failure.

    Tables already completed by an earlier attempt with the same ``run_id`` are skipped.
    """

    def load_table(name: str) -> TableLoad:
        start_time = perf_counter()
        table = warehouse.table(layer, name)
        if run_id is not None and table.resume(run_id):
            log.info("kept %s.%s from an earlier attempt", layer, name)
            return TableLoad(layer, name, table.read(), 0.0)
        try:
            stored_df = writers[name](
                partial(table.replace, partition_by=partition_by, run_id=run_id)
            )
        except Exception as error:
            raise LoadError(layer, name, error) from error
        result = TableLoad(layer, name, stored_df, perf_counter() - start_time)
        log.info("loaded %s.%s in %.2f s", layer, name, result.seconds)
        return result

    try:
        return run_concurrently(
            warehouse.spark, [partial(load_table, name) for name in writers]
        )
    except LoadError as error:
        log.error("%s", error)
        raise
