"""Convert chat event logs into training transcripts with a loss mask.

The log is partitioned by conversation and sorted by sequence number. Each message's events are replayed to get its
final text, and the messages are rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Processing is streamed: a task
holds one message and one bounded transcript part in memory, and long conversations are partitioned by turn range.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    floor,
    left,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from cartilha.llm.tasks import Batches, map_batches
from cartilha.operators.layout import union_tables

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

START = "start"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

# Conversations are partitioned into sections of this many turns; each section is emitted in parts of about this length.
TURNS_PER_SECTION = 256
MAX_PART_CHARS = 1 << 20

_EVENT_TYPES = {
    "conv_id": "long",
    "turn": "long",
    "message_id": "string",
    "seq": "long",
    "kind": "string",
    "role": "string",
    "text": "string",
    "edit_start": "long",
    "edit_end": "long",
}
_OPTIONAL_COLUMNS = ("message_id", "edit_start", "edit_end")
_TRANSCRIPT_SCHEMA = "conv_id long, section long, part int, whole boolean, text string, loss_spans array<struct<start: int, end: int>>"
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_ROWS_PER_BATCH = 2048

# Sentinel added to section 0 when a conversation has other sections. Real turns in section 0 are never negative.
_MARKER_TURN = -1


class Event(NamedTuple):
    """One row of the sorted event log."""

    conv_id: int | None
    turn: int | None
    message_id: str | None
    seq: int | None
    kind: str | None
    role: str | None
    text: str | None
    edit_start: int | None
    edit_end: int | None
    section: int | None


def messages_to_events(conversations: DataFrame) -> DataFrame:
    """Convert finished messages (``conv_id``, ``turn``, ``role``, ``text``) to a log with one ``start`` event per row.

    Every row becomes a separate message, including duplicates. Rows within a turn are ordered by role, text
    prefix, and then text hash.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    messages = conversations.select("conv_id", "turn", role, text)
    id_parts = (
        col("role"),
        left("text", lit(32)),
        xxhash64("text"),
        monotonically_increasing_id(),
    )
    return messages.withColumns(
        {"message_id": concat_ws("\0", *id_parts), "seq": lit(0), "kind": lit(START)}
    )


def format_conversations(
    events: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render each conversation's final messages as a transcript ``text`` with its ``loss_spans``.

    A message is keyed by ``conv_id``, ``turn`` and an optional string ``message_id``; messages are rendered in that
    order, nulls last. A message's events are applied in ``seq`` order according to their ``kind``:

    - ``start`` creates the message with a ``role`` and optional initial ``text``;
    - ``delta`` appends streamed ``text``;
    - ``edit`` replaces the code points from ``edit_start`` to ``edit_end`` (by default, all) with ``text``;
    - ``regenerate`` discards the current content and restarts with ``text``;
    - ``delete`` removes the message until it is started or regenerated again.

    Unknown or null kinds and extra columns are ignored. A message's events are deduplicated by ``seq``, keeping the
    first when sorted by the remaining columns; events with a null ``seq`` are all applied, last. A null role or text
    is treated as empty, and null ``conv_id`` rows form one conversation. A conversation with no messages has empty text.

    Most conversations produce a single row, flagged ``whole``. Very long ones span multiple rows, ordered by
    ``section`` (nulls last) and ``part``; turns are never split. ``loss_spans`` are the code point ranges of the
    row's text that belong to ``trained_roles``.
    """
    input_columns = {name.lower() for name in events.columns}
    columns = [
        (
            lit(None)
            if name in _OPTIONAL_COLUMNS and name not in input_columns
            else col(name)
        )
        .cast(dtype)
        .alias(name)
        for name, dtype in _EVENT_TYPES.items()
    ]
    event_log = events.select(*columns).withColumn(
        "section", floor(col("turn") / TURNS_PER_SECTION)
    )
    split_conv_ids = (
        event_log.filter(~col("section").eqNullSafe(0)).select("conv_id").distinct()
    )
    event_log = (
        union_tables(
            [
                event_log,
                split_conv_ids.withColumns(
                    {"section": lit(0), "turn": lit(_MARKER_TURN)}
                ),
            ]
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            *map(asc_nulls_last, ["conv_id", "section", *list(_EVENT_TYPES)[1:]])
        )
    )

    def iter_transcripts(batches: Batches) -> Iterator[tuple]:
        for (conv_id, section), section_events in groupby(
            map(Event._make, _iter_rows(batches)), attrgetter("conv_id", "section")
        ):
            first_event = next(section_events)
            is_only_section = section == 0 and first_event.turn != _MARKER_TURN
            events_by_message = groupby(
                chain([first_event], section_events), attrgetter("turn", "message_id")
            )
            messages = filter(
                None,
                (
                    replay_events(message_events)
                    for _, message_events in events_by_message
                ),
            )
            for part_index, (is_last, *part) in enumerate(
                _render_transcript(messages, trained_roles)
            ):
                yield conv_id, section, part_index, is_only_section and is_last and part_index == 0, *part

    return map_batches(
        event_log,
        lambda batches: _batch_rows(iter_transcripts(batches)),
        _TRANSCRIPT_SCHEMA,
    )


def compute_transcript_digests(transcripts: DataFrame) -> DataFrame:
    """Parse formatted transcripts and compute digests for validating them against the source data.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's role, newline, text and newline;
    ``loss_chars`` and ``loss_sha256`` over all unescaped text under the loss mask; and ``formatted_chars``.
    Hashing is order-dependent, so all parts of a split conversation are streamed through a single task.
    """
    all_parts = transcripts.select(
        "conv_id", "section", "part", "whole", "text", "loss_spans"
    )
    split_parts = all_parts.filter(~col("whole")).repartition("conv_id")
    ordered_dfs = all_parts.filter("whole"), split_parts.sortWithinPartitions(
        "conv_id", asc_nulls_last("section"), "part"
    )

    def iter_digests(batches: Batches) -> Iterator[tuple]:
        for conv_id, parts in groupby(_iter_rows(batches), itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for *_, transcript, loss_spans in parts:
                formatted_chars += len(transcript)
                for role, text in parse(transcript):
                    n_turns += 1
                    turns_hash.update(f"{role}\n{text}\n".encode())
                for span in loss_spans:
                    text = unescape(transcript[span["start"] : span["end"]])
                    loss_chars += len(text)
                    loss_hash.update(text.encode())
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    return union_tables(
        map_batches(
            df, lambda batches: _batch_rows(iter_digests(batches)), _DIGEST_SCHEMA
        )
        for df in ordered_dfs
    )


def replay_events(events: Iterable[Event]) -> tuple[str, str] | None:
    """Apply a message's sorted events and return its final role and text, or None if it is deleted or never created."""
    role = ""
    chunks = []
    deleted = False
    last_seq = None
    for event in events:
        is_duplicate = event.seq is not None and event.seq == last_seq
        if is_duplicate or event.kind not in (START, DELTA, EDIT, REGENERATE, DELETE):
            continue
        role = event.role or role
        text = event.text or ""
        last_seq = event.seq
        if event.kind in (START, REGENERATE):
            chunks, deleted = [text], False
        elif event.kind == DELTA:
            chunks.append(text)
        elif event.kind == EDIT:
            old_text = "".join(chunks)
            start = max(0, event.edit_start or 0)
            chunks = [
                old_text[:start],
                text,
                (
                    ""
                    if event.edit_end is None
                    else old_text[max(start, event.edit_end) :]
                ),
            ]
        else:
            deleted = True
    return (role, "".join(chunks)) if chunks and not deleted else None


def escape(text: str) -> str:
    """Insert an extra backslash between ``<`` and ``|`` so that the text cannot contain a special token."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def parse(transcript: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn in a transcript."""
    return (
        (unquote(match[1]), unescape(match[2]))
        for match in _TURN_PATTERN.finditer(transcript)
    )


def _render_transcript(
    messages: Iterable[tuple[str, str]], trained_roles: Sequence[str]
) -> Iterator[tuple[bool, str, list]]:
    """Yield ``(is_last, text, loss_spans)`` for each part of a transcript."""
    chunks, loss_spans, length = [], [], 0
    for role, text in messages:
        if length >= MAX_PART_CHARS:
            yield False, "".join(chunks), loss_spans
            chunks, loss_spans, length = [], [], 0
        header = f"{TURN_START}{quote(role)}\n"
        body = escape(text)
        start = length + len(header)
        if role in trained_roles:
            loss_spans.append((start, start + len(body)))
        chunks += header, body, TURN_END
        length = start + len(body) + len(TURN_END)
    yield True, "".join(chunks), loss_spans


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batch_rows(rows: Iterable[tuple]) -> Iterator[Sequence]:
    """Group rows into columnar batches bounded by row count and total text length."""
    batch, num_chars = [], 0
    for row in rows:
        batch.append(row)
        num_chars += sum(len(value) for value in row if isinstance(value, str))
        if len(batch) >= _ROWS_PER_BATCH or num_chars >= MAX_PART_CHARS:
            yield list(zip(*batch))
            batch, num_chars = [], 0
    if batch:
        yield list(zip(*batch))
