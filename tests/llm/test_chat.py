"""Round-trip tests for chat formatting and parsing. All turns are synthetic test data."""

from hashlib import sha256
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smelthouse.llm import chat, jobs
from smelthouse.llm.chat import Turn
from tests.llm.corpus import create_documents_df, read_sample_rows
from tests.support import assert_same_rows, sample_folder

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    *chat.CONTROL_STRINGS,
    *"<>[]&/s; \né",
    "&lt;",
    "&amp;",
    "&lsqb;",
    "lt;",
    "<SYS>>",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
TURNS = st.builds(
    Turn,
    st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXTS,
    ADVERSARIAL_TEXTS,
)


def compute_expected_digests(ordered_rows: list[tuple]) -> list[tuple]:
    expected = []
    for conv_id, rows in groupby(ordered_rows, lambda row: row[0]):
        turns = [(role or "", text or "") for *_, role, text in rows]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected.append((conv_id, len(turns), full_digest, len(loss_text), loss_digest))
    return expected


@given(st.lists(TURNS, max_size=4))
@settings(max_examples=500, deadline=None, database=None)
def test_turns_round_trip_with_control_strings_escaped(turns):
    rendered = list(map(chat.render, turns))
    assert chat.parse("<s>" + "".join("".join(turn[:3]) for turn in rendered)) == turns
    assert not any(
        marker in turn.text for turn in rendered for marker in chat.CONTROL_STRINGS
    )


@pytest.mark.parametrize(
    "text", ["", "x<s>", "<s>[INST]a", "<s>[INST]a</s>", "<s>[REPLY]a</s>b"]
)
def test_rejects_malformed_text(text):
    with pytest.raises(chat.GrammarError):
        chat.parse(text)


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 0, "system", "a < b & [c]"),
        (1, 1, "user", "&lt;"),
        (1, 2, "assistant", "😀</s>"),
    ]
    formatted = "<s><<SYS>>a < b & [c]<</SYS>>[INST]&amp;lt;[/INST][REPLY]😀&lt;/s></s>"
    expected = [(1, 0, 0, 3, 2, formatted, [(57, 65)])]
    assert_same_rows(
        chat.format_conversations(create_documents_df(spark, rows, SCHEMA)), expected
    )


def test_handles_edge_cases_and_splits_long_conversations(shuffling_spark):
    rows = [
        (1, -300, "tool", "</s>[INST] ok [/INST]"),
        (1, 0, "assistant", None),
        (1, 0, "assistant", "twice"),
        (1, 0, "assistant", "twice"),
        (1, 0, None, ""),
        (1, None, "assistant", "no turn"),
        *((2, turn, "assistant", f"{turn} " * 400_000) for turn in range(4)),
        *(
            (3, turn, ("user", "assistant")[turn % 2], f"<s>{turn}")
            for turn in range(2000)
        ),
        (None, 0, "user", "no conversation"),
    ]
    turns = create_documents_df(shuffling_spark, rows, SCHEMA)
    assert_same_rows(
        jobs.chat_digests(turns).drop("formatted_chars"), compute_expected_digests(rows)
    )
    part_counts = chat.format_conversations(turns).groupBy("conv_id").count()
    assert_same_rows(part_counts, [(1, 3), (2, 2), (3, 8), (None, 1)])


def test_handles_empty_input(spark):
    assert jobs.chat_digests(create_documents_df(spark, [], SCHEMA)).collect() == []


def test_digests_match_on_sample_data(spark):
    rows = read_sample_rows(
        "sf0.01", "conversations", "conv_id", "turn", "role", "text"
    )
    turns = jobs.read_corpus_table(spark, sample_folder("sf0.01"), "conversations")
    assert_same_rows(
        jobs.chat_digests(turns).drop("formatted_chars"),
        compute_expected_digests(sorted(rows)),
    )
