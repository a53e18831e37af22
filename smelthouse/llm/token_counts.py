"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

Implements the automaton of Song et al., "Fast WordPiece Tokenization" (2021), which traverses a
trie of the vocabulary. On a mismatch, the node's failure link leads to the node for the suffix that
remains after popping the longest matches. Each node stores its number of failure pops, so no
character is read twice.
"""

from collections import deque
from collections.abc import Iterable
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from smelthouse.llm.arrays import sizes_to_offsets
from smelthouse.llm.documents import doc_id, sanitized_text
from smelthouse.llm.tasks import map_texts
from smelthouse.llm.tokenizer import resolve_vocabulary_path

DEFAULT_PIECE_FILE = "piece_bpe_32k.model"

# WordPiece prefixes continuation pieces; SentencePiece prefixes word-initial pieces.
CONTINUES, _BEGINS = "##", "▁"

_WORD_ROOT, _REST_ROOT, _NOWHERE = 0, 1, -1


def count_tokens(docs: DataFrame, pieces: Iterable[str] | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row.

    Text is split on ASCII whitespace, and each word, regardless of length, is tokenized left to
    right by longest match. A word that can't be tokenized is unknown and counts as one token.
    ``pieces`` is a WordPiece vocabulary and defaults to the result of :func:`read_pieces`.

    A null or empty text has zero counts. Duplicate rows and rows with a null id each produce an
    output row. Other columns are ignored, and empty input returns an empty result.
    """
    step = partial(
        _count_batch_tokens, tuple(read_pieces() if pieces is None else pieces)
    )
    schema = "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint"
    return map_texts(
        docs.select(doc_id(), sanitized_text()), step, schema, piece_bytes=8 << 20
    )


def read_pieces(vocabulary_file: str | None = None) -> list[str]:
    """Read a WordPiece vocabulary with one piece per line, or convert a SentencePiece ``.model``.

    Defaults to the model in ``TOKENIZER_DIR``. When a model is converted, its single-character
    pieces may also begin a word.
    """
    path = resolve_vocabulary_path(vocabulary_file, DEFAULT_PIECE_FILE)
    if not path.endswith(".model"):
        return Path(path).read_text("utf-8").split("\n")
    model = SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(model.vocab_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        if piece.startswith(_BEGINS):
            pieces.add(piece[1:])
        else:
            pieces |= (
                {CONTINUES + piece, piece} if len(piece) == 1 else {CONTINUES + piece}
            )
    return sorted(piece for piece in pieces if piece and _BEGINS not in piece)


class PieceAutomaton:
    """Two tries, for word-initial and continuation pieces, connected by failure links."""

    def __init__(self, pieces: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces if piece}
        self._failure = [_NOWHERE] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_WORD_ROOT, _REST_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                queue.append(node)
                link = (
                    (_REST_ROOT, 1)
                    if node in terminal_nodes
                    else self._fall(parent, character)
                )
                self._failure[node], self._popped[node] = link

    def count(self, word: str) -> int:
        """Return the number of pieces in ``word``, or 0 if it is unknown or empty."""
        edges = self._edges
        failure_links = self._failure
        failure_pops = self._popped
        node, count = _WORD_ROOT, 0
        for character in word:
            while character not in edges[node]:
                count += failure_pops[node]
                node = failure_links[node]
                if node == _NOWHERE:
                    return 0
            node = edges[node][character]
        while node != _REST_ROOT:
            count += failure_pops[node]
            node = failure_links[node]
            if node == _NOWHERE:
                return 0
        return count

    def _insert(self, piece: str) -> int:
        is_continuation = piece.startswith(CONTINUES) and piece != CONTINUES
        node = _REST_ROOT if is_continuation else _WORD_ROOT
        for character in piece.removeprefix(CONTINUES) if is_continuation else piece:
            if character not in self._edges[node]:
                self._edges[node][character] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][character]
        return node

    def _fall(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until ``character`` matches; return the next node and pop count."""
        count = 0
        while self._failure[node] != _NOWHERE:
            count += self._popped[node]
            node = self._failure[node]
            if character in self._edges[node]:
                return self._edges[node][character], count
        return _NOWHERE, 0


_get_automaton = lru_cache(maxsize=1)(PieceAutomaton)


def _count_batch_tokens(pieces: tuple[str, ...], rows: pa.RecordBatch) -> list:
    """Compute per-row counts, running the automaton once per distinct word in the batch."""
    word_lists = pc.ascii_split_whitespace(rows["text"])
    words = word_lists.flatten().dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    counts = np.fromiter(
        map(_get_automaton(pieces).count, distinct_words), np.int64, len(distinct_words)
    )
    is_word = distinct_words != ""
    is_unknown = is_word & (counts == 0)
    word_indices = words.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    metrics = is_word, counts + is_unknown, is_unknown
    return [
        rows["doc_id"],
        *(
            np.diff(sizes_to_offsets(metric[word_indices])[offsets])
            for metric in metrics
        ),
    ]
