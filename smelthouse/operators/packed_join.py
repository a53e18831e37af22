"""A join that shuffles rows as compressed columnar blocks.

In a row-based shuffle, a table takes four to five times the space of its Parquet files. Here the
rows for each partition are first packed into Parquet blocks. Spark shuffles the blocks, and each
task unpacks and joins those that it receives.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smelthouse.operators.sizing import get_rows_per_task

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Input bytes that a task packs or joins at a time, and maximum joined rows per output batch.
_CHUNK_BYTES = 48 << 20
_BATCH_ROWS = 20_000

# Above this task count, a chunk splits into blocks so small that packing saves little.
_MAX_TASKS = 4096


def should_use_packed_join(spark: SparkSession, rows: int) -> bool:
    """Return whether the row count needs several tasks, but not so many that blocks become tiny."""
    return 1 < rows / get_rows_per_task(spark) <= _MAX_TASKS


def packed_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner"],
    tasks: int,
    task: Column | None = None,
    distinct_rows: bool = False,
) -> DataFrame:
    """Run ``rows.join(table, keys, how)`` in ``tasks`` partitions. Salt any hot keys beforehand.

    ``task`` computes a row's partition ID from its join keys, by default by hashing them. With
    ``distinct_rows``, ``rows`` is deduplicated, and each task holds its whole partition in memory.
    """
    keys = list(keys)
    key_schema = rows.select(keys).union(table.select(keys)).schema
    typed_keys = [F.col(field.name).cast(field.dataType) for field in key_schema]
    rows, table = (
        side.select(*typed_keys, *side.drop(*keys).columns) for side in (rows, table)
    )
    task = pmod(xxhash64(*keys), lit(tasks)) if task is None else task
    left_schema, right_schema = (
        to_arrow_schema(side.schema.toNullable(), prefers_large_types=True)
        for side in (rows, table)
    )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left_blocks, right_blocks = [], []
        for batch in batches:
            for record in batch.to_pylist():
                (right_blocks if record["is_table"] else left_blocks).append(
                    record["block"]
                )
        left_tables = _unpack_blocks(left_blocks, left_schema)
        if distinct_rows:
            left_tables = [_deduplicate(pa.concat_tables(left_tables))]
        right = pa.concat_tables(
            _unpack_blocks(right_blocks, right_schema)
        ).combine_chunks()
        yield from _join_chunks(
            _rechunk(left_tables), right, keys, keep_unmatched=how == "left"
        )

    return (
        _pack_blocks(rows, task, distinct_rows)
        .withColumn("is_table", lit(False))
        .union(_pack_blocks(table, task).withColumn("is_table", lit(True)))
        .repartitionById(tasks, "task")
        .mapInArrow(
            join_partition,
            StructType([*rows.schema, *table.drop(*keys).schema]).toNullable(),
        )
    )


def _pack_blocks(rows: DataFrame, task: Column, distinct: bool = False) -> DataFrame:
    """Serialize each chunk of rows into one Parquet block per destination partition."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rechunk(pa.Table.from_batches([batch]) for batch in batches):
            chunk = _deduplicate(chunk) if distinct else chunk
            task_index = _index_rows_by_key(chunk, ["_task"])
            payload = chunk.drop_columns("_task")
            for task_id, row_indices in zip(
                task_index["_task"], task_index["_place_list"]
            ):
                sink = pa.BufferOutputStream()
                pq.write_table(
                    payload.take(row_indices.values),
                    sink,
                    compression="zstd",
                    use_dictionary=False,
                    write_statistics=False,
                    store_schema=False,
                )
                yield pa.record_batch(
                    {"task": [task_id], "block": [sink.getvalue().to_pybytes()]}
                )

    return rows.withColumn("_task", task.cast("int")).mapInArrow(
        pack_partition, "task int, block binary"
    )


def _unpack_blocks(blocks: Iterable[bytes], schema: pa.Schema) -> Iterator[pa.Table]:
    yield schema.empty_table()
    for block in blocks:
        yield pq.ParquetFile(pa.BufferReader(block)).read(use_threads=False).cast(
            schema
        )


def _rechunk(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Combine Arrow tables into non-empty chunks of about ``_CHUNK_BYTES``."""
    buffer, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            chunk = pa.concat_tables(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield chunk
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


def _join_chunks(
    chunks: Iterable[pa.Table], table: pa.Table, keys: list[str], keep_unmatched: bool
) -> Iterator[pa.RecordBatch]:
    """Join each chunk to ``table``, yielding bounded batches regardless of join fan-out."""
    groups = _index_rows_by_key(table, keys)
    group_keys = _numbered(groups, keys, "_group")
    index_lists = groups["_place_list"].combine_chunks()
    # Unmatched rows go to an extra sentinel group, whose only table index is null.
    table_indices = pa.concat_arrays([index_lists.flatten(), pa.nulls(1, pa.int64())])
    group_sizes = np.append(index_lists.value_lengths(), int(keep_unmatched))
    group_ends = group_sizes.cumsum()
    payload = table.drop_columns(keys)
    for chunk in chunks:
        matches = _numbered(chunk, keys, "_row").join(
            group_keys, keys, None, "inner", use_threads=False
        )
        group_ids = np.full(len(chunk), len(groups))
        group_ids[matches["_row"].to_numpy()] = matches["_group"].to_numpy()
        row_ends = group_sizes[group_ids].cumsum()
        for start in range(0, row_ends[-1], _BATCH_ROWS):
            output_idx = np.arange(start, min(start + _BATCH_ROWS, row_ends[-1]))
            row_idx = np.searchsorted(row_ends, output_idx, side="right")
            match_idx = table_indices.take(
                group_ends[group_ids[row_idx]] - (row_ends[row_idx] - output_idx)
            )
            columns = [
                *chunk.take(row_idx).columns,
                *(col.take(match_idx) for col in payload.columns),
            ]
            yield from pa.table(
                columns, chunk.column_names + payload.column_names
            ).to_batches()


def _index_rows_by_key(rows: pa.Table, keys: list[str]) -> pa.Table:
    """Return each distinct key with its row indices as ``_place_list``."""
    by_key = _numbered(rows, keys, "_place").group_by(keys, use_threads=False)
    return by_key.aggregate([("_place", "list")])


def _numbered(rows: pa.Table, keys: list[str], name: str) -> pa.Table:
    return rows.select(keys).append_column(name, pa.array(np.arange(len(rows))))


def _deduplicate(rows: pa.Table) -> pa.Table:
    return (
        rows.group_by(rows.column_names, use_threads=False)
        .aggregate([])
        .combine_chunks()
    )
