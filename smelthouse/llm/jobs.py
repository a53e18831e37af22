"""Jobs that run the corpus operators on a data directory with production settings.

Each job processes its entire table and reports counts and digests, so two runs can be compared
without transferring texts or ids.
"""

import zlib
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from smelthouse.llm import (
    bpe,
    chat,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    repeats,
    token_counts,
    token_files,
    toxicity,
)
from smelthouse.llm.arrays import flatten_lists
from smelthouse.llm.tasks import map_batches, map_rows
from smelthouse.storage.scratch import new_scratch_path

RECIPE = mixing.Recipe(weights=(3, 1, 2), volume=1.5, max_epochs=2)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of ids and text."""
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), with_decoded=True
    )
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.find_duplicate_groups(
        docs, near_duplicates.SimilarityConfig(threshold=0.85)
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 100 = 0")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using corpus-wide references."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality.evaluate_quality(docs, quality.build_language_references(docs))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the training mix, with its source's target."""
    allocations = mixing.allocate_copies(
        read_corpus_table(spark, data_dir, "documents"), RECIPE
    )
    return allocations.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, word pieces and unknown words in each document."""
    return token_counts.count_tokens(read_corpus_table(spark, data_dir, "documents"))


def orc_token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all token ids to ``output_dir`` (default: scratch space) and return a manifest."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_corpus_table(spark, data_dir, "documents"), output_dir
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_batches(
        token_files.read_token_files(spark, output_dir), _checksum_token_ids, schema
    )


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a classifier chain on the labels in ``data_dir``: first ``junk``, then ``toxic``."""
    labels = read_corpus_table(spark, data_dir, "labels")
    labels = labels.selectExpr("doc_id", "1 - quality AS junk", "toxic")
    return toxicity.train(docs, labels, categories=["junk", "toxic"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``toxic`` prediction and per-category probabilities."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = toxicity.score(docs, toxicity_model(spark, docs, data_dir))
    return scores.selectExpr("doc_id", "p_toxic > 0.5 AS toxic", "p_toxic", "p_junk")


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest after removing repeats of at least 100 bytes."""
    return repeats.find_repeats(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash their parsed turns and the text in their loss spans.

    Hashing is sequential, so a conversation's parts stream through a single task, one at a time.
    """
    ordered = chat.format_conversations_ordered(turns)
    schema = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,
        loss_sha256 string, formatted_chars bigint"""
    return map_rows(
        ordered.select("conv_id", "formatted", "loss_spans"), _digest_chats, schema
    )


def _checksum_token_ids(rows: pa.RecordBatch) -> list:
    ids, offsets = flatten_lists(rows["token_ids"])
    ids = ids.astype("<i4", copy=False)
    checksums = [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)]
    return [rows["doc_id"], rows["start"], offsets[1:] - offsets[:-1], checksums]


def _digest_chats(parts: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, itemgetter(0)):
        turns_hash, loss_hash = sha256(), sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, formatted, loss_spans in conv_parts:
            formatted_chars += len(formatted)
            for role, text in chat.parse(formatted):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in loss_spans:
                loss_text = chat.unescape(formatted[span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
