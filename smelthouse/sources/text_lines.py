"""Read text files in parallel into DataFrames of ``file_path``, ``line_no`` and ``line_text``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from smelthouse.operators.frames import union_all
from smelthouse.operators.joins import lookup
from smelthouse.storage.files import Location
from smelthouse.storage.scratch import materialize


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files under ``folder``, with ``file_path`` relative to it."""
    text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    return number_lines(
        _with_file_metadata(text_df, _relative_file_path(spark, folder))
    )


def watch_landing_folder(
    spark: SparkSession, folder: str, max_files: int = 1000
) -> DataFrame:
    """Stream the lines of new files, never splitting a file across micro-batches.

    Pass each micro-batch to ``number_lines``.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", max_files)
    text_df = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    return _with_file_metadata(text_df, _relative_file_path(spark, folder))


def read_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read lines from each table's file or folder, with ``file_path`` as ``<table>/<file URI>``."""

    def read_table_lines(table: str) -> DataFrame:
        file_path = concat(lit(f"{table}/"), "_metadata.file_path")
        return _with_file_metadata(
            spark.read.text(paths[table], lineSep="\n"), file_path
        )

    return number_lines(union_all(map(read_table_lines, paths)))


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Assign 1-based line numbers within each file, even if it is split across tasks.

    The input must still be in read order. Lines are numbered within each split, then offset by the
    line count of the preceding splits.
    """
    split_keys = ["file_path", "split_start"]
    indexed_df = materialize(
        lines_df.withColumn("place", monotonically_increasing_id())
    )
    window = Window.partitionBy("file_path").orderBy("split_start")
    offsets_df = (
        indexed_df.groupBy(split_keys)
        .agg(count("*").alias("lines"), F.max("place").alias("last_place"))
        .select(
            *split_keys,
            (F.sum("lines").over(window) - col("last_place")).alias("shift"),
        )
    )
    joined_df = lookup(
        indexed_df, materialize(offsets_df), split_keys, "inner", hot_in="rows"
    )
    return joined_df.selectExpr("file_path", "place + shift AS line_no", "line_text")


def _with_file_metadata(text_df: DataFrame, file_path: Column) -> DataFrame:
    return text_df.select(
        file_path.alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def _relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return each file's path relative to ``folder``.

    Spark reports file URIs percent-encoded and, for streaming reads, with an empty host.
    """
    root = Location(spark, folder).absolute().rstrip("/")
    decoded_uri = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return substr(
        regexp_replace(decoded_uri, r"^(\w+):///", "$1:/"), lit(len(root) + 2)
    )
