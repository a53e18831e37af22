"""Tests for WordPiece automaton token counts against greedy longest-match tokenization."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from smelthouse.llm import jobs
from smelthouse.llm.token_counts import PieceAutomaton, count_tokens, read_pieces
from tests.llm import brute_force
from tests.llm.corpus import create_documents_df, read_sample_rows
from tests.support import assert_same_rows, sample_folder

WORDPIECE_VOCABS = st.sets(st.text("abé", min_size=1, max_size=4), max_size=25)


def count_tokens_greedily(
    word: str, initial_pieces: set[str], suffix_pieces: set[str]
) -> int:
    count = 0
    while word:
        matches = filter(word.startswith, suffix_pieces if count else initial_pieces)
        if not (match_length := max(map(len, matches), default=0)):
            return 0
        word, count = word[match_length:], count + 1
    return count


@given(
    WORDPIECE_VOCABS,
    WORDPIECE_VOCABS,
    st.lists(st.text("abé", max_size=12), min_size=10),
)
@settings(max_examples=300, deadline=None, database=None)
def test_automaton_matches_greedy_tokenization(initial_pieces, suffix_pieces, words):
    automaton = PieceAutomaton(
        [*initial_pieces, *(f"##{piece}" for piece in suffix_pieces)]
    )
    for word in words:
        assert automaton.count(word) == count_tokens_greedily(
            word, initial_pieces, suffix_pieces
        )


def test_count_tokens_handles_edge_cases_and_very_long_words(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    pieces = read_pieces(str(tmp_path / "vocab.txt"))
    rows = [(1, " abcdz\tabcz\n\na a "), (2, None), (2, None), (3, ""), (4, " \v")]
    counts_df = count_tokens(
        create_documents_df(spark, [*rows, (None, "a" + "b" * 10**6)]), pieces
    )
    zero_counts = [(doc_id, 0, 0, 0) for doc_id in (2, 2, 3, 4)]
    assert_same_rows(counts_df, [(1, 3, 6, 2), *zero_counts, (None, 1, 10**6 + 1, 0)])
    assert count_tokens(create_documents_df(spark, []), pieces).collect() == []


def test_word_piece_counts_job_matches_tokenizers_library(spark):
    vocabulary = {
        piece: token_id for token_id, piece in enumerate(["[UNK]", *read_pieces()])
    }
    model = WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6)
    expected = []
    for doc_id, text in read_sample_rows("sf0.01", "documents", "doc_id", "text"):
        words = brute_force.split_words(text)
        ids = [token.id for word in words for token in model.tokenize(word)]
        expected.append((doc_id, len(words), len(ids), ids.count(0)))
    assert_same_rows(jobs.word_piece_counts(spark, sample_folder("sf0.01")), expected)
