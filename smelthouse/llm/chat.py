"""Format conversations as training text that is verified to parse back into the same turns.

The grammar::

    conversation = "<s>" turn*
    turn         = "<<SYS>>" text "<</SYS>>"            system
                 | "[INST]" text "[/INST]"              user
                 | "[REPLY]" text "</s>"                assistant
                 | "[ROLE]" text "[/ROLE]" text "</s>"  any other role, by name

A text contains none of these control strings, and uses ``&lt;``, ``&lsqb;`` and ``&amp;`` as
escapes for ``<``, ``[`` and ``&``. Each turn is first rendered verbatim and parsed back. Escaping
is applied incrementally and only if that round trip fails, so ordinary texts are unchanged.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, make_valid_utf8, struct

from smelthouse.llm.documents import sanitized_text
from smelthouse.llm.tasks import map_rows
from smelthouse.operators.joins import semi_join, anti_join
from smelthouse.storage.scratch import materialize

_BEGIN, _TRAINED_ROLE = "<s>", "assistant"
_ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_CUSTOM_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "</s>")
_ENTITIES = {"<": "&lt;", "[": "&lsqb;", "&": "&amp;"}

CONTROL_STRINGS = sorted({_BEGIN, *_CUSTOM_ROLE_MARKERS}.union(*_ROLE_MARKERS.values()))

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ENTITY_PATTERN = re.compile("|".join(_ENTITIES.values()))
_ENTITY_TO_CHARACTER = {entity: character for character, entity in _ENTITIES.items()}
_MARKERS_TO_ROLE = {markers: role for role, markers in _ROLE_MARKERS.items()}

_TURNS_PER_SECTION = 256

_SCHEMA = """conv_id bigint, section bigint, part int, n_turns int, n_escaped int, formatted string,
    loss_spans array<struct<start: int, end: int>>"""


class Turn(NamedTuple):
    """A conversation turn: the speaker's role and the message text."""

    role: str
    text: str


class GrammarError(ValueError):
    """Raised when text doesn't parse as a valid sequence of turns."""


def format_conversations(
    turns: DataFrame, section_turns: int = _TURNS_PER_SECTION, part_chars: int = 1 << 20
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``formatted`` text.

    ``loss_spans`` are the zero-based, end-exclusive code point ranges of the assistant's texts.
    ``n_escaped`` counts how many of the ``n_turns`` turns needed escaping.

    Most conversations produce one row. A longer one is partitioned by ``section``, one per
    ``section_turns`` turn numbers, and a new ``part`` begins after ``part_chars`` characters. Each
    row holds whole turns and parses independently. Sorting by section (nulls last) and part
    restores the conversation order.

    A null role or text is treated as empty. Null turn numbers sort last; ties, including duplicate
    rows, are all kept and ordered by role and text. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input gives an empty result.
    """
    rows = turns.select(
        col("conv_id").cast("bigint").alias("conv_id"),
        expr(f"CAST(turn AS bigint) DIV {section_turns}").alias("section"),
        "turn",
        make_valid_utf8(col("role").cast("string")).alias("role"),
        sanitized_text(),
    )
    sorted_rows = rows.repartition("conv_id", "section").sortWithinPartitions(
        *map(asc_nulls_last, rows.columns)
    )
    return map_rows(sorted_rows, partial(_format_sections, part_chars), _SCHEMA)


def format_conversations_ordered(turns: DataFrame) -> DataFrame:
    """Like :func:`format_conversations`, but keep each conversation sorted within one partition.

    Single-section conversations already satisfy this, so only the others are shuffled again.
    """
    turns = turns.select(
        "conv_id", "turn", "role", "text", struct("conv_id").alias("key")
    )
    is_first_section = col("turn").between(0, _TURNS_PER_SECTION - 1)
    long_conv_keys = materialize(
        turns.filter(~is_first_section.eqNullSafe(True)).select("key").distinct()
    )
    long_convs = (
        format_conversations(semi_join(turns, long_conv_keys, "key"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("section"), "part")
    )
    return format_conversations(anti_join(turns, long_conv_keys, "key")).unionByName(
        long_convs
    )


def parse(formatted: str) -> list[Turn]:
    """Parse formatted text into turns in a single left-to-right pass."""
    parts = _CONTROL_PATTERN.split(formatted)
    markers, texts = parts[1::2], parts[2::2]
    if parts[0] or markers[:1] != [_BEGIN] or texts[0]:
        raise GrammarError(f"the text doesn't begin with {_BEGIN} and a turn")
    turns, pos = [], 1
    while pos < len(markers):
        if tuple(markers[pos : pos + 3]) == _CUSTOM_ROLE_MARKERS:
            role, pos = unescape(texts[pos]), pos + 1
        elif (role := _MARKERS_TO_ROLE.get(tuple(markers[pos : pos + 2]))) is None:
            raise GrammarError(f"{markers[pos]} begins no complete turn")
        if texts[pos + 1]:
            raise GrammarError(f"there is text after the {markers[pos + 1]} of a turn")
        turns.append(Turn(role, unescape(texts[pos])))
        pos += 2
    return turns


def unescape(text: str) -> str:
    """Replace the entities in a formatted turn's text with their original characters."""
    return _ENTITY_PATTERN.sub(lambda found: _ENTITY_TO_CHARACTER[found[0]], text)


class RenderedTurn(NamedTuple):
    """A turn's text, its opening and closing markers, and whether it needed escaping."""

    opening: str
    text: str
    closing: str
    is_escaped: bool


def render(turn: Turn) -> RenderedTurn:
    """Render a turn with the minimum escaping needed to round-trip through :func:`parse`."""
    for step, escape in enumerate(_ESCAPE_STEPS):
        prefix, suffix, end = _CUSTOM_ROLE_MARKERS
        opening, closing = _ROLE_MARKERS.get(turn.role) or (
            prefix + escape(turn.role) + suffix,
            end,
        )
        text = escape(turn.text)
        with suppress(GrammarError):
            if parse(_BEGIN + opening + text + closing) == [turn]:
                return RenderedTurn(opening, text, closing, is_escaped=step > 0)
    raise GrammarError(f"no escaping gives back a turn of role {turn.role!r}")


def _escape_match(found: re.Match) -> str:
    return _ENTITIES[found[0][0]] + found[0][1:]


def _escape_controls(text: str) -> str:
    return _CONTROL_PATTERN.sub(_escape_match, text)


def _escape_entities_and_controls(text: str) -> str:
    return _escape_controls(_ENTITY_PATTERN.sub(_escape_match, text))


_ESCAPE_STEPS: tuple[Callable[[str], str], ...] = (
    str,
    _escape_controls,
    _escape_entities_and_controls,
)


def _format_sections(part_chars: int, rows: Iterable[tuple]) -> Iterator[tuple]:
    for section_key, section_rows in groupby(rows, itemgetter(0, 1)):
        turns = (Turn(role or "", text) for *_, role, text in section_rows)
        for part, part_turns in enumerate(_split_into_parts(turns, part_chars)):
            yield *section_key, part, len(part_turns), *_format_part(part_turns)


def _split_into_parts(turns: Iterable[Turn], part_chars: int) -> Iterator[list[Turn]]:
    part, size = [], 0
    for turn in turns:
        if size >= part_chars:
            yield part
            part, size = [], 0
        part.append(turn)
        size += len(turn.role) + len(turn.text) + 1
    yield part


def _format_part(turns: list[Turn]) -> tuple[int, str, list[dict]]:
    """Return the escaped turn count, text and loss spans, verifying the full text round-trips."""
    pieces = [_BEGIN]
    spans = []
    size = len(_BEGIN)
    n_escaped = 0
    for turn in turns:
        opening, text, closing, is_escaped = render(turn)
        start = size + len(opening)
        if turn.role == _TRAINED_ROLE:
            spans.append({"start": start, "end": start + len(text)})
        pieces += opening, text, closing
        size = start + len(text) + len(closing)
        n_escaped += is_escaped
    formatted = "".join(pieces)
    if parse(formatted) != turns:
        raise GrammarError("turns that parse one by one don't parse in a row")
    return n_escaped, formatted, spans
