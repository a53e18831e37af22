"""Tests that BPE encoding with shared chunks exactly matches the tokenizers library."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from smelthouse.llm import bpe, jobs
from smelthouse.llm.arrays import to_binary_array, to_list_array, flatten_bytes
from smelthouse.llm.tokenizer import (
    load_tokenizer,
    read_definition,
    resolve_vocabulary_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, create_df, sample_folder

TOKENIZER_DEFINITION = read_definition(None)
FRAGMENTS = [*" \n\t\r'.!1aAséà×я漢😀  　\x85\x1f", "  ", "'ll", "<|endoftext|>", "<|"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


@given(st.lists(TEXTS, min_size=1, max_size=4))
@settings(max_examples=400, deadline=None, database=None)
def test_per_word_encoding_matches_full_text_encoding(library_ids, texts):
    tokenizer = load_tokenizer(TOKENIZER_DEFINITION)
    ids = tokenizer.encode(*flatten_bytes(pa.array(texts)))
    assert to_list_array(*ids).to_pylist() == list(map(library_ids, texts))
    assert tokenizer.decode(*ids) == texts


def test_chunk_boundaries_are_content_defined():
    def split_into_chunks(*texts):
        data, offsets = flatten_bytes(pa.array(texts))
        return to_binary_array(data, bpe.chunk_offsets(data, offsets, 128)).to_pylist()

    passage = generate_text(1, 2000)
    standalone = split_into_chunks(passage)
    embedded = split_into_chunks(
        "before", generate_text(2, 77) + passage + generate_text(3, 9)
    )
    assert len(standalone) > 50 and len(set(standalone) - set(embedded)) <= 3
    assert "".join(chunk.decode() for chunk in standalone) == passage


def test_shares_only_chunks_found_in_multiple_documents(spark):
    passage = generate_text(1, 400)
    rows = [(1, passage), (2, passage), (3, "The only one of its kind.")]
    docs = create_df(spark, rows, "doc_id bigint, text string")
    shared = dict(bpe._encode_shared_chunks(docs, TOKENIZER_DEFINITION, 64).collect())
    assert shared.keys() == {1, 2} and len(shared[1]) > 20
    assert sorted(shared[1]) == sorted(shared[2])


@pytest.mark.parametrize("chunk_bytes", [4, 64])
def test_repairs_chunk_boundaries_for_edge_cases_and_duplicates(
    shuffling_spark, library_ids, chunk_bytes
):
    passage = generate_text(1, 300)
    unspaced = generate_text(2, 300).replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        unspaced,
        f"x{unspaced}",
        generate_text(3, 100_000) + passage,
    ]
    texts += [replace_random_words(passage, seed, 3) for seed in range(8)] + [
        passage
    ] * 12
    rows = [
        *enumerate(texts),
        (None, passage),
        (20, passage),
        (20, passage),
        (21, "other"),
    ]
    encoded = bpe.encode(
        create_documents_df(shuffling_spark, rows), chunk_bytes=chunk_bytes
    )
    assert_same_rows(encoded, [(doc_id, library_ids(text)) for doc_id, text in rows])
    assert_same_rows(
        bpe.decode(encoded), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    reference = Tokenizer.from_str(TOKENIZER_DEFINITION)
    id_lists = [
        *np.random.default_rng(0).integers(0, 300, (50, 12)).tolist(),
        [50256, 99999, 64],
        [],
    ]
    rows = [*enumerate(id_lists), (-1, None), (-2, [None, -5, 64])]
    expected = [
        (n, reference.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(id_lists)
    ]
    decoded = bpe.decode(create_df(spark, rows, "doc_id bigint, token_ids array<int>"))
    assert_same_rows(decoded, [*expected, (-1, ""), (-2, "a")])


def test_handles_empty_input(spark):
    assert bpe.decode(bpe.encode(create_documents_df(spark, []))).collect() == []


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_definition(resolve_vocabulary_path(None, "word_bpe_49k.json"))


def test_job_round_trips_sample_data(spark, library_ids):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, text in read_sample_rows("sf0.01", "documents", "doc_id", "text")
        for ids in [library_ids(text)]
    ]
    assert_same_rows(jobs.bpe_round_trip(spark, sample_folder("sf0.01")), expected)
