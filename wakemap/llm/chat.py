r"""Chat formatting with round-trip validation against the template's grammar.

    conversation := BEGIN turn*
    turn         := OPEN(role) content CLOSE(role)  |  ROLE content TEXT content END

Each rendered conversation is parsed back and compared with the source turns. Turns that fail the round trip
are escaped until the two match. Escaping inserts a backslash after a marker's first
character, so ``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``. Other backslashes are unchanged.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
FORMATTED_SCHEMA = (
    "conv_id long, section long, part long, text string, loss_spans array<struct<start: long, end: long>>,"
    " n_turns long, n_escaped long"
)
SECTION_TURNS = 1024
_BATCH_CHARS = 1 << 22


class GrammarError(ValueError):
    """Raised when text is not a valid conversation in the template's grammar."""


class Turn(NamedTuple):
    role: str
    text: str


class RenderedConversation(NamedTuple):
    """Rendered training text. ``loss_spans`` are the half-open code point ranges included in the training loss."""

    text: str
    loss_spans: list[tuple[int, int]]
    n_turns: int
    n_escaped: int


class ChatTemplate:
    """Markers that delimit turns. For roles not in ``roles``, the three ``other`` markers wrap the role name and text."""

    def __init__(
        self,
        begin: str = "<s>",
        roles: Mapping[str, tuple[str, str]] = ROLE_MARKERS,
        other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]"),
        learned_role: str = "assistant",
    ) -> None:
        markers = {
            begin,
            *other,
            *(marker for pair in roles.values() for marker in pair),
        }
        first_chars = {marker[:1] for marker in markers}
        if any(
            len(marker) < 2 or "\\" in marker or first_chars & set(marker[1:])
            for marker in markers
        ):
            raise ValueError(
                "a marker needs two characters or more, no backslash, and no marker's initial inside it"
            )
        self.begin = begin
        self.roles = dict(roles)
        self.other = other
        self.learned_role = learned_role
        self._opened_by = {opening: role for role, (opening, _) in roles.items()}
        if len({begin, other[0], *self._opened_by}) < len(roles) + 2:
            raise ValueError("every role needs an opening marker of its own")
        self._marker = re.compile(
            "|".join(map(re.escape, sorted(markers, reverse=True)))
        )
        marker_parts = [
            (re.escape(marker[0]), re.escape(marker[1:])) for marker in sorted(markers)
        ]
        self._to_escape = re.compile(
            "|".join(rf"{first}(?=\\*{rest})" for first, rest in marker_parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{first}\\(?=\\*{rest})" for first, rest in marker_parts)
        )

    def escape(self, content: str) -> str:
        return self._to_escape.sub(lambda match: match[0] + "\\", content)

    def unescape(self, content: str) -> str:
        return self._escaped.sub(lambda match: match[0][0], content)

    def parse(self, text: str) -> list[Turn]:
        """Parse a rendered conversation into turns, left to right without backtracking."""
        pos = 0

        def read_until(expected: str) -> str:
            nonlocal pos
            match = self._marker.search(text, pos)
            if not match or match[0] != expected:
                raise GrammarError(f"expected {expected} after position {pos}")
            content, pos = text[pos : match.start()], match.end()
            return self.unescape(content)

        if read_until(self.begin):
            raise GrammarError(f"expected {self.begin} at the start")
        turns = []
        while pos < len(text):
            opening = self._marker.match(text, pos)
            if not opening or opening[0] not in (self.other[0], *self._opened_by):
                raise GrammarError(f"expected a turn at position {pos}")
            pos = opening.end()
            if opening[0] == self.other[0]:
                turns.append(Turn(read_until(self.other[1]), read_until(self.other[2])))
            else:
                role = self._opened_by[opening[0]]
                turns.append(Turn(role, read_until(self.roles[role][1])))
        return turns

    def format(self, turns: Sequence[Turn]) -> RenderedConversation:
        """Render text that parses back to exactly ``turns``, escaping only the turns that conflict with markers."""
        escaped_indices: set[int] = set()
        while not self._reads_as(
            (rendered := self._render(turns, escaped_indices)).text, turns
        ):
            round_trip_results = (
                self._reads_as(self._render([turn], set()).text, [turn])
                for turn in turns
            )
            failed_indices = {
                index for index, passed in enumerate(round_trip_results) if not passed
            }
            if failed_indices <= escaped_indices:
                raise GrammarError(
                    "the template is ambiguous: escaping does not restore the turns"
                )
            escaped_indices |= failed_indices
        return rendered

    def _reads_as(self, text: str, turns: Sequence[Turn]) -> bool:
        try:
            return self.parse(text) == list(turns)
        except GrammarError:
            return False

    def _render(
        self, turns: Sequence[Turn], escaped_indices: set[int]
    ) -> RenderedConversation:
        pieces = [self.begin]
        spans = []
        length = len(self.begin)
        for index, turn in enumerate(turns):
            role_name, content = (
                map(self.escape, turn) if index in escaped_indices else turn
            )
            opening, closing = self.roles.get(turn.role) or (
                self.other[0] + role_name + self.other[1],
                self.other[2],
            )
            start = length + len(opening)
            if turn.role == self.learned_role:
                spans.append((start, start + len(content)))
            pieces += opening, content, closing
            length = start + len(content) + len(closing)
        return RenderedConversation(
            "".join(pieces), spans, len(turns), len(escaped_indices)
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    section_turns: int = SECTION_TURNS,
    part_chars: int = 1 << 22,
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` as training texts with their loss masks.

    A typical conversation produces one row. To bound task memory for very long conversations, each range of
    ``section_turns`` turn numbers forms a separate ``section``, and a section starts a new ``part`` after
    ``part_chars`` code points. Each row can be parsed independently, and turns are never split. A section's parts
    are contiguous and ordered within one partition.

    A null text or role is treated as empty, a null turn as -1, and rows with a null ``conv_id`` as one
    conversation. Ties on turn number are broken by role and text, and duplicate rows are all
    rendered. Other columns are ignored, and empty input produces empty output.
    """
    template = template or ChatTemplate()
    schema = to_arrow_schema(StructType.fromDDL(FORMATTED_SCHEMA))

    def render_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        buffer, buffered_chars = [], 0
        for (conv_id, section), section_rows in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            for part, part_turns in enumerate(
                _split_into_parts(
                    (Turn(row["role"], row["text"]) for row in section_rows), part_chars
                )
            ):
                rendered = template.format(part_turns)
                buffer.append(
                    {
                        "conv_id": conv_id,
                        "section": section,
                        "part": part,
                        **rendered._asdict(),
                    }
                )
                buffered_chars += len(rendered.text)
                if buffered_chars >= _BATCH_CHARS:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    cleaned_df = turns.selectExpr(
        "CAST(conv_id AS long) AS conv_id",
        f"nvl(turn, -1) div {section_turns} AS section",
        "nvl(turn, -1) AS turn",
        "make_valid_utf8(nvl(role, '')) AS role",
        "make_valid_utf8(nvl(text, '')) AS text",
    )
    return (
        cleaned_df.repartition("conv_id", "section")
        .sortWithinPartitions(*cleaned_df.columns)
        .mapInArrow(render_partition, FORMATTED_SCHEMA)
    )


def _split_into_parts(turns: Iterable[Turn], part_chars: int) -> Iterator[list[Turn]]:
    buffer, buffered_chars = [], 0
    for turn in turns:
        buffer.append(turn)
        buffered_chars += len(turn.role) + len(turn.text) + 1
        if buffered_chars >= part_chars:
            yield buffer
            buffer, buffered_chars = [], 0
    if buffer:
        yield buffer
