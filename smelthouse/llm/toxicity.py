"""Toxicity detection with a classifier chain trained on labelled documents.

A text's terms are its ASCII-lowercased words, their stems and its runs of punctuation. Term
frequencies are normalised by the square root of the text length, so neither a single word in a long
text nor the length itself dominates the score. The chain is fitted on a bounded sample and then
scores each full text within its partition, without a shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, octet_length, xxhash64

from smelthouse.llm import classifier_chain
from smelthouse.llm.arrays import (
    to_list_array,
    flatten_bytes,
    find_item_indices,
    mask_to_spans,
    flatten_matrix,
    run_offsets,
    hash_spans,
)
from smelthouse.llm.classifier_chain import NUM_FEATURES, Examples, ChainStage
from smelthouse.llm.documents import doc_id, pack_row, sanitized_text
from smelthouse.llm.tasks import map_texts
from smelthouse.storage.scratch import materialize, scratch_scope

# Words longer than this many bytes also emit a prefix of this length as their stem.
_STEM_BYTES = 6

# Added to each text's term count during length normalisation to smooth very short texts.
_EXTRA_TERMS = 100

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_IS_MARK_BYTE = np.array([chr(byte) in string.punctuation for byte in range(256)])


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier chain with one stage per category, in category order."""

    categories: tuple[str, ...]
    chain: list[ChainStage]


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 20_000,
    max_example_bytes: int = 64 << 20,
    num_folds: int = 4,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the 0/1 ``categories`` columns of ``labels``, in order, joined on ``doc_id``.

    The model is fitted on a seeded sample of at most ``max_examples`` labelled documents and
    ``max_example_bytes`` of text. Identical texts are assigned to the same fold.

    A null label excludes the example for that category. If an id has several labels, the maximum
    is used, and duplicate rows count once. Null ids and labels with no matching document are
    ignored. With no training examples, every probability is 0.5.
    """
    targets = [F.max(col(name).cast("double")) for name in categories]
    labelled = labels.groupBy(doc_id()).agg(array(*targets).alias("truth"))
    labelled = labelled.join(docs.select(doc_id()).distinct(), "doc_id", "left_semi")
    sampled_labels = labelled.withColumn("draw", xxhash64("doc_id", lit(seed)))
    with scratch_scope(docs.sparkSession):
        sampled_labels = broadcast(
            materialize(sampled_labels.orderBy("draw").limit(max_examples))
        )
        sample = materialize(
            docs.select(doc_id(), sanitized_text())
            .join(sampled_labels, "doc_id")
            .distinct()
        )
        examples, targets, digests = _collect_examples(
            _limit_sample_bytes(sample, max_example_bytes)
        )
    labels_by_category = targets.reshape(-1, len(categories)).T
    chain = classifier_chain.fit(
        examples, labels=labels_by_category, folds=digests % num_folds
    )
    return ToxicityModel(tuple(categories), chain)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and one ``p_<category>`` probability per category for every row.

    Null text is treated as empty and gets the model's base rates. Duplicate rows and rows with a
    null id are preserved. Other columns are ignored, and empty input gives an empty result.
    """
    scored = _score_documents(docs, doc_id(), model)
    score_cols = (
        scored.probabilities[i].alias(f"p_{name}")
        for i, name in enumerate(model.categories)
    )
    return scored.select("doc_id", *score_cols)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    rejected: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Drop rows scoring above ``threshold`` in any ``rejected`` category, keeping all columns."""
    scored = _score_documents(docs, pack_row(docs), model)
    for category in rejected:
        scored = scored.filter(
            scored.probabilities[model.categories.index(category)] <= threshold
        )
    return scored.select("row.*")


def extract_term_features(texts: pa.Array) -> Examples:
    """Return hashed, length-normalised term frequencies for each text."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    word_starts, word_sizes = mask_to_spans(_IS_WORD_BYTE[data], offsets)
    punct_starts, punct_sizes = mask_to_spans(_IS_MARK_BYTE[data], offsets)
    stem_starts = word_starts[word_sizes > _STEM_BYTES]
    starts = np.concatenate([word_starts, punct_starts, stem_starts])
    sizes = np.concatenate(
        [word_sizes, punct_sizes, np.full(len(stem_starts), _STEM_BYTES)]
    )
    text_indices = find_item_indices(offsets, starts)
    term_hashes = hash_spans(data, starts, sizes) % NUM_FEATURES
    term_keys = np.sort(text_indices * NUM_FEATURES + term_hashes.view(np.int64))
    key_offsets = run_offsets(term_keys)
    rows, features = np.divmod(term_keys[key_offsets[:-1]], NUM_FEATURES)
    smoothed_lengths = np.bincount(text_indices, minlength=len(texts)) + _EXTRA_TERMS
    values = np.diff(key_offsets) * np.sqrt(_EXTRA_TERMS / smoothed_lengths)[rows]
    return Examples(
        len(texts), rows, features.astype(np.int32), values.astype(np.float32)
    )


def _limit_sample_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Keep examples in ascending ``draw`` order while their total text fits in ``max_bytes``."""
    sizes = sample.groupBy("draw").agg(F.sum(octet_length("text")).alias("bytes"))
    sizes = sizes.toArrow().sort_by("draw")
    over_limit = sizes["draw"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) > max_bytes
    ]
    return (
        sample.filter(col("draw") < int(over_limit[0])) if len(over_limit) else sample
    )


def _collect_examples(sample: DataFrame) -> tuple[Examples, np.ndarray, np.ndarray]:
    """Collect the sample's features, labels and text digests in a deterministic order."""
    sorted_sample = sample.withColumn("digest", xxhash64("text")).orderBy(
        "draw", "digest"
    )
    schema = (
        "digest bigint, truth array<double>, features array<int>, values array<float>"
    )
    table = map_texts(sorted_sample, _featurize_examples, schema).toArrow()
    labels, features, values = (
        pc.list_flatten(column).to_numpy() for column in table.columns[1:]
    )
    rows = np.repeat(
        np.arange(len(table), dtype=np.int32), pc.list_value_length(table["values"])
    )
    return (
        Examples(len(table), rows, features, values),
        labels,
        table["digest"].to_numpy().copy(),
    )


def _featurize_examples(rows: pa.RecordBatch) -> list:
    examples = extract_term_features(rows["text"])
    offsets = np.searchsorted(examples.rows, np.arange(len(rows) + 1))
    feature_arrays = (
        to_list_array(values, offsets)
        for values in (examples.features, examples.values)
    )
    return [rows["digest"], rows["truth"], *feature_arrays]


def _score_documents(
    docs: DataFrame, passthrough_col: Column, model: ToxicityModel
) -> DataFrame:
    rows = docs.select(passthrough_col, sanitized_text())
    schema = (
        rows.drop("text")
        .withColumn("probabilities", lit(None).cast("array<double>"))
        .schema
    )
    return map_texts(rows, partial(_score_texts, model.chain), schema)


def _score_texts(chain: list[ChainStage], rows: pa.RecordBatch) -> list:
    probabilities = classifier_chain.predict(chain, extract_term_features(rows["text"]))
    return [
        rows.column(0),
        to_list_array(*flatten_matrix(np.column_stack(probabilities))),
    ]
