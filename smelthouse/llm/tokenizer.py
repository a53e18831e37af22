"""A byte-level BPE tokenizer of the ``tokenizers`` library, applied to many texts at once.

Such a tokenizer splits a text by a fixed pattern and never merges across the splits. Texts are cut
into *words* at places where that pattern is sure to split, so the library is asked about each
distinct word only once and the ids are still exactly those of the whole text.
"""

import json
import os
import re
import string
from array import array
from codecs import charmap_decode
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from smelthouse.llm.arrays import RaggedArray, to_binary_array, flatten_bytes

DEFAULT_BPE_FILE = "byte_bpe_50k.json"

# A process remembers the ids of this many words of up to this many bytes, then starts afresh.
_REMEMBERED_WORDS, _REMEMBERED_BYTES = 690_000, 40

# Latin or Cyrillic letters after at most one space, which the pattern never splits.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+")

# The vocabulary writes a visible Latin-1 byte as itself, and the others as U+0100 and up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(0x100 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)

# In UTF-8, every space beyond ASCII has one of these as its last byte but one.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def resolve_vocabulary_path(path: str | None, default_name: str) -> str:
    """``path``, or else the file of that name in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)


def read_definition(tokenizer_file: str | None) -> str:
    """The content of a tokenizer's JSON file, which tasks pass to :func:`load_tokenizer`."""
    definition = Path(
        resolve_vocabulary_path(tokenizer_file, DEFAULT_BPE_FILE)
    ).read_text("utf-8")
    parts = json.loads(definition)
    splitter = parts["pre_tokenizer"] or {}
    stripping = ("lstrip", "rstrip", "single_word")
    if (
        parts["normalizer"]
        or splitter.get("type") != "ByteLevel"
        or splitter["add_prefix_space"]
        or not splitter.get("use_regex", True)
        or any(token[option] for token in parts["added_tokens"] for option in stripping)
    ):
        raise ValueError(
            "the tokenizer must be a plain byte-level BPE that leaves texts unchanged"
        )
    return definition


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> "ByteBpe":
    """The tokenizer of this process, whose remembered words serve one task after another."""
    return ByteBpe(definition)


class ByteBpe:
    """Encodes flat UTF-8 texts to flat int32 ids, and back."""

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._merge = self._library.model.tokenize
        added = self._library.get_added_tokens_decoder()
        self._has_plain_added_token = any(
            _PLAIN_WORD.fullmatch(f"{token.content}x") for token in added.values()
        )
        added = {token_id: token.content.encode() for token_id, token in added.items()}
        self._spellings = _spellings(self._library.get_vocab(), added)
        self._splits_between = _build_safe_split_table(list(added.values())).ravel()
        self._remembered: dict[bytes, bytes] = {}
        self.token_bytes = np.diff(flatten_bytes(self._spellings)[1])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> RaggedArray:
        """The ids of each text."""
        bounds = self.word_offsets(data, offsets)
        ids, id_offsets = flatten_bytes(
            self.encode_words(to_binary_array(data, bounds)), np.int32
        )
        return ids, id_offsets[np.searchsorted(bounds, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of each list of ids. Unknown ids are skipped and broken UTF-8 is replaced."""
        unknown = len(self._spellings) - 1
        known = np.where((ids >= 0) & (ids < unknown), ids, unknown).astype(np.int32)
        data, token_offsets = flatten_bytes(self._spellings.take(known))
        return [
            str(data[a:b], "utf-8", "replace")
            for a, b in pairwise(token_offsets[offsets])
        ]

    def word_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The offsets of non-empty words that make up the texts and can be encoded one by one."""
        splits = np.zeros(len(data) + 1, bool)
        splits[1:-1] = self._splits_between.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        after_wide = np.flatnonzero(splits[1:] & (data >= 0x80)) + 1
        splits[after_wide] = ~np.isin(data[after_wide - 2], _MULTIBYTE_SPACE_BYTES)
        splits[offsets] = True
        return np.flatnonzero(splits)

    def encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word, packed into a binary."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._remembered.get, distinct))
        for place in [place for place, ids in enumerate(packed) if ids is None]:
            packed[place] = self._learn(distinct[place])
        return pa.array(packed, pa.large_binary()).take(coded.indices)

    def _learn(self, word: bytes) -> bytes:
        """Plain letters need no splitting, so they go straight to the library's merge model."""
        text = word.decode()
        if _PLAIN_WORD.fullmatch(text) and not self._has_plain_added_token:
            ids = [
                token.id
                for token in self._merge(charmap_decode(word, None, _BYTE_ALPHABET)[0])
            ]
        else:
            ids = self._library.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        packed = array("i", ids).tobytes()
        if len(word) <= _REMEMBERED_BYTES:
            if len(self._remembered) == _REMEMBERED_WORDS:
                self._remembered.clear()
            self._remembered[word] = packed
        return packed


def _spellings(vocabulary: dict[str, int], added: dict[int, bytes]) -> pa.Array:
    """The bytes of each id, and an empty entry at the end for unknown ids."""
    spellings = [b""] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        spellings[token_id] = added.get(token_id) or bytes(
            map(_BYTE_ALPHABET.index, token)
        )
    return pa.array(spellings, pa.large_binary())


def _build_safe_split_table(added_tokens: list[bytes]) -> np.ndarray:
    """For each pair of bytes, whether the pattern splits between them wherever they stand.

    It does where white space follows anything else, and punctuation follows a letter or digit.
    The caller rules out that a first byte beyond ASCII ends a space.
    """
    spaces = list(string.whitespace.encode())
    marks = list(string.punctuation.encode())
    alphanumeric = list((string.ascii_letters + string.digits).encode())
    splits = np.zeros((256, 256), bool)
    splits[np.ix_([*alphanumeric, *marks, *range(0x80, 0xC0)], spaces)] = True
    splits[np.ix_(alphanumeric, marks)] = True
    for token in added_tokens:
        splits[list(token[:-1]), list(token[1:])] = False
    return splits
