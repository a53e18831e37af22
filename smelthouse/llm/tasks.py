"""Running array code in Spark's tasks, a bounded piece of a partition at a time."""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, islice, pairwise
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import smelthouse
from smelthouse.llm.arrays import run_offsets
from smelthouse.storage.files import Location
from smelthouse.storage.scratch import new_app_scratch_path

Batches = Iterable[pa.RecordBatch]

# Takes some rows and returns the columns of the result, as arrays or lists.
Step = Callable[[pa.RecordBatch], Sequence]

# Rows that are made one by one go back to Spark this many at a time.
_RESULT_ROWS = 64

# The applications whose executors have been sent this library.
_shipped_to: set[str] = set()


def map_partitions(
    rows: DataFrame,
    work: Callable[[Batches], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``work`` on each partition's batches; it yields the columns of ``schema``, in parts."""
    _ship_package(rows.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in work(batch for batch in batches if batch.num_rows):
            if len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    run.__name__ = _get_step_name(work)
    return rows.mapInArrow(run, schema)


def map_batches(rows: DataFrame, step: Step, schema: str | StructType) -> DataFrame:
    """Run ``step`` on each batch of narrow rows."""
    return map_partitions(rows, _make_partition_function(step, iter), schema)


def map_texts(
    rows: DataFrame, step: Step, schema: str | StructType, piece_bytes: int = 1 << 20
) -> DataFrame:
    """Run ``step`` on pieces whose column ``text`` holds about ``piece_bytes``, plus one text."""
    return map_partitions(
        rows,
        _make_partition_function(step, partial(text_pieces, size=piece_bytes)),
        schema,
    )


def map_groups(
    rows: DataFrame,
    key: str,
    step: Step,
    schema: str | StructType,
    piece_bytes: int = 1 << 20,
) -> DataFrame:
    """Run ``step`` on pieces of whole groups, sorted by the non-null integer column ``key``.

    The caller bounds the size of a group. Unlike ``applyInArrow``, many small groups share a call.
    """
    in_groups = rows.repartition(key).sortWithinPartitions(key)
    pieces = partial(_group_pieces, key=key, size=piece_bytes)
    return map_partitions(in_groups, _make_partition_function(step, pieces), schema)


def map_rows(
    rows: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``work`` as tuples, for work that is sequential by nature."""

    def in_columns(batches: Batches) -> Iterator[Sequence]:
        as_tuples = (
            zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
        )
        results = work(chain.from_iterable(as_tuples))
        while some := list(islice(results, _RESULT_ROWS)):
            yield [list(column) for column in zip(*some)]

    in_columns.__name__ = _get_step_name(work)
    return map_partitions(rows, in_columns, schema)


def text_pieces(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose column ``text`` holds about ``size`` bytes, plus one text."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for first, end in pairwise(run_offsets(ends // size)):
            yield batch.slice(first, end - first)


def _make_partition_function(
    step: Step, pieces: Callable[[Batches], Batches]
) -> Callable:
    def work(batches: Batches) -> Iterable[Sequence]:
        return map(step, pieces(batches))

    work.__name__ = _get_step_name(step)
    return work


def _get_step_name(function: Callable) -> str:
    """What a step is called in query plans."""
    return getattr(function, "func", function).__name__.lstrip("_")


def _group_pieces(batches: Batches, key: str, size: int) -> Iterator[pa.RecordBatch]:
    """A group that reaches the end of a slice is held back, since the next may continue it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        rows = max(1, batch.num_rows * size // batch.nbytes)
        for first in range(0, batch.num_rows, rows):
            part = batch.slice(first, rows)
            keys = part[key].to_numpy()
            last_group = np.searchsorted(keys, keys[-1])
            if last_group or (held and held[0][key][0].as_py() != keys[0]):
                yield pa.concat_batches([*held, part.slice(0, last_group)])
                held = []
            held.append(part.slice(last_group))
    if held:
        yield pa.concat_batches(held)


def _ship_package(spark: SparkSession) -> None:
    """Let executors import this library although it isn't installed on them."""
    context = spark.sparkContext
    package = Path(smelthouse.__file__).parent
    if context.applicationId in _shipped_to or not package.is_dir():
        return
    archive = io.BytesIO()
    with ZipFile(archive, "w") as files:
        for module in package.rglob("*.py"):
            files.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_app_scratch_path(spark, 'smelthouse')}.zip"
    Location(spark, path).create(archive.getvalue())
    context.addPyFile(path)
    _shipped_to.add(context.applicationId)
