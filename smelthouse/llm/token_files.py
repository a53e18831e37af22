"""Store token ids in ORC files that support stripe-level reads and lookups by document.

A directory holds consecutive ``doc_id`` ranges, with one *shard* per file and one row per document.
ORC stores the ids with integer run-length encoding. Each stripe has a row index with the ``doc_id``
range of each row group, plus a Bloom filter on those ids, so lookups can skip files, stripes and
row groups. Spark distributes the stripes of a file across tasks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from smelthouse.llm.arrays import to_list_array, flatten_bytes
from smelthouse.llm.documents import doc_id, sanitized_text
from smelthouse.llm.tasks import Batches, map_partitions, text_pieces
from smelthouse.llm.tokenizer import load_tokenizer, read_definition
from smelthouse.operators.joins import lookup
from smelthouse.storage.scratch import materialize

_SCHEMA = "doc_id bigint, shard int, start_in_shard bigint, n_tokens bigint, token_ids array<int>"

_PIECE_BYTES = 4 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    stripe_bytes: int = 8 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to a new directory at ``path``.

    Documents are sorted by ascending ``doc_id``, with one shard per shuffle partition. The row
    index has one entry per ``row_index_stride`` documents; ORC requires a stride of at least 1000.

    A null or empty text is stored as just ``end_id``. Rows with a null id sort last. Rows with
    duplicate ids are all stored, ordered by text hash. Other columns are ignored. Empty input
    produces a directory with no rows.
    """
    texts = docs.select(doc_id(), sanitized_text())
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    encode_shard = partial(_encode_shard, read_definition(tokenizer_file), end_id)
    orc_options = {
        "compression": "zstd",
        "orc.compression.zstd.level": 1,
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": row_index_stride,
        "orc.create.index": True,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    map_partitions(sorted_df, encode_shard, _SCHEMA).write.options(**orc_options).orc(
        path
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for each stored document.

    ``start`` is the total token count of all preceding documents. Filters on ``doc_id`` are pushed
    down to the ORC statistics and Bloom filters. Only per-shard totals are shuffled.
    """
    tokens_df = spark.read.schema(_SCHEMA).orc(path)
    shard_totals = tokens_df.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    preceding_tokens = F.sum("total").over(Window.orderBy("shard")) - col("total")
    shard_starts = materialize(
        shard_totals.select("shard", preceding_tokens.alias("shard_start"))
    )
    return lookup(tokens_df, shard_starts, "shard", hot_in="rows").selectExpr(
        "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "token_ids"
    )


def _encode_shard(definition: str, end_id: int, batches: Batches) -> Iterator[list]:
    tokenizer = load_tokenizer(definition)
    shard_id = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in text_pieces(batches, _PIECE_BYTES):
        token_ids, offsets = tokenizer.encode(*flatten_bytes(batch["text"]))
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        shard_ids = np.full(len(batch), shard_id, np.int32)
        starts = tokens_written + offsets[:-1]
        yield [
            batch["doc_id"],
            shard_ids,
            starts,
            np.diff(offsets),
            to_list_array(token_ids, offsets),
        ]
        tokens_written += len(token_ids)
