"""Format conversations for training using a declarative chat template, a role state machine and a loss mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from crosstide.llm.prefix_sums import with_global_rank, with_neighbors
from crosstide.llm.text import null_to_empty

_AUDIT_SCHEMA = pa.schema(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "error": pa.string(),
    }
)
_AUDIT_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Role:
    """A role's turn format and its state transition, from any state in ``speaks_in`` to ``leads_to``."""

    opening: str
    closing: str
    speaks_in: tuple[str, ...]
    leads_to: str
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format with a state machine that starts in ``initial`` and must end in an ``accepting`` state.

    For an unknown role, the three ``unknown`` markers delimit the role name and text. Within text, ``escape`` is
    doubled and is also inserted after the first character of every marker, which prevents turn injection.
    """

    begin: str
    roles: Mapping[str, Role]
    initial: str
    accepting: tuple[str, ...]
    unknown: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        if len(self.escape) != 1 or any(
            len(marker) < 2 or self.escape in marker for marker in self.markers
        ):
            raise ValueError(
                "the escape must be one character, and each marker two or more others"
            )
        openings = [
            self.begin,
            self.unknown[0],
            *(role.opening for role in self.roles.values()),
        ]
        if sum(
            marker.startswith(prefix) for marker in openings for prefix in openings
        ) > len(openings):
            raise ValueError("no opening marker may start with another")

    @property
    def markers(self) -> list[str]:
        """All distinct control markers, sorted."""
        role_markers = (
            marker
            for role in self.roles.values()
            for marker in (role.opening, role.closing)
        )
        return sorted({self.begin, *self.unknown, *role_markers})

    def escaped(self, text: Column) -> Column:
        """Escape every marker and escape character in the text."""
        tokens = [self.escape, *self.markers]
        first_chars = re.escape("".join(sorted({token[0] for token in tokens})))
        token_pattern = "|".join(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in tokens
        )
        return regexp_replace(
            text, f"(?=[{first_chars}])(?:{token_pattern})", "$0\\" + self.escape
        )

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escaped` to recover the original text."""
        return re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", text)

    def read_turn(self, formatted: str) -> tuple[str, str, str] | None:
        """Parse the first turn into ``(role, text, remainder)``, or return None if it is incomplete."""
        formatted = formatted.removeprefix(self.begin)
        for name, role in self.roles.items():
            if formatted.startswith(role.opening):
                text, end_marker, remainder = formatted.removeprefix(
                    role.opening
                ).partition(role.closing)
                return (name, self.unescape(text), remainder) if end_marker else None
        opening, separator, closing = self.unknown
        turn, end_marker, remainder = formatted.removeprefix(opening).partition(closing)
        name, _, text = turn.partition(separator)
        return (
            (self.unescape(name), self.unescape(text), remainder)
            if end_marker
            else None
        )


# An optional system prompt, then alternating user and assistant turns, ending with the assistant.
# Loss is computed only on assistant text.
INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": Role("[SYS]", "[/SYS]", speaks_in=("start",), leads_to="briefed"),
        "user": Role(
            "[INST]",
            "[/INST]",
            speaks_in=("start", "briefed", "answered"),
            leads_to="asked",
        ),
        "assistant": Role(
            "[ANS]",
            "</s>",
            speaks_in=("asked",),
            leads_to="answered",
            loss_on_text=True,
        ),
    },
    initial="start",
    accepting=("answered",),
)


def validate_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Validate rows of ``conv_id``, ``turn`` and ``role`` against the state machine, without reading any text.

    Returns one row per turn with ``conv_id``, ``position`` (as in :func:`format_chats`), global ``rank`` and
    ``error``: null, ``unknown role``, ``out of turn`` or ``unfinished``. A role's transition applies even after an
    error, so a turn's state depends only on the previous turn and any conversation can be distributed across tasks.
    """
    ranked = with_global_rank(
        turns.select("conv_id", _turn_sort_key().alias("position")),
        ["conv_id", "position"],
    )
    ranked = ranked.withColumn("role", col("position.role"))
    next_state = _map_role(
        {name: lit(role.leads_to) for name, role in template.roles.items()}, lit(None)
    )
    neighbors_df = with_neighbors(
        ranked,
        struct(struct("conv_id").alias("of"), next_state.cast("string").alias("state")),
    )
    is_first, is_last = (
        ~col(f"{side}.of").eqNullSafe(col("own.of")) for side in ("previous", "next")
    )

    state = when(is_first, template.initial).otherwise(col("previous.state"))
    is_allowed = _map_role(
        {name: state.isin(*role.speaks_in) for name, role in template.roles.items()},
        lit(False),
    )
    error = (
        when(isnull("own.state"), "unknown role")
        .when(~coalesce(is_allowed, lit(False)), "out of turn")
        .when(is_last & ~col("own.state").isin(*template.accepting), "unfinished")
    )
    return neighbors_df.select("conv_id", "position", "rank", error.alias("error"))


def format_chats(
    turns: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``segments`` of ``text`` with a ``loss`` flag.

    Returns one row per turn with its ``conv_id`` and ``position``, plus a header row that begins each conversation
    and holds the first ``error`` found by :func:`validate_turns`. Invalid turns are still formatted; use
    :func:`drop_invalid_conversations` to remove their conversations. Text is formatted map-side, so it only needs to
    be shuffled in :func:`explode_ordered_segments`.

    Turns are ordered by ``turn`` (nulls last), then by role and escaped text. Duplicate rows are separate turns, and a
    null role or text is treated as empty. Rows with a null ``conv_id`` form a single conversation. Empty input yields
    empty output, and additional columns are ignored.
    """
    normalized = turns.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    formatted = normalized.select(
        "conv_id",
        _turn_sort_key().alias("position"),
        _build_turn_segments(template).alias("segments"),
    )
    first_error = F.min(when(isnotnull("error"), struct("rank", "error")))["error"]
    conv_errors = (
        validate_turns(normalized, template)
        .groupBy("conv_id")
        .agg(first_error.alias("error"))
    )
    # Header rows have a null position, so they sort before every turn.
    headers = conv_errors.withColumn(
        "segments", array(_make_segment(lit(template.begin)))
    )
    return formatted.unionByName(headers, allowMissingColumns=True)


def drop_invalid_conversations(formatted: DataFrame) -> DataFrame:
    """Drop all rows of conversations that have a validation error."""
    invalid_ids = formatted.where(isnotnull("error")).select(
        col("conv_id").alias("faulty")
    )
    return formatted.join(
        invalid_ids.hint("rebalance"),
        col("conv_id").eqNullSafe(col("faulty")),
        "left_anti",
    )


def explode_ordered_segments(formatted: DataFrame) -> DataFrame:
    """Explode segments into rows of ``conv_id``, ``text``, ``loss`` and ``error``, contiguous per conversation.

    Intended for consumers that must read a whole conversation in order. The sort can spill to disk, so a task never
    needs to hold an entire conversation in memory.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position", "segments"
    )
    return ordered.select("conv_id", inline("segments"), "error")


def audit_chats(
    formatted: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations back into turns and compute checksums of the training input.

    Returns one row per ``conv_id`` with ``n_turns``; ``turns_sha256`` over each turn's role, newline, text and
    newline; ``loss_chars`` and ``loss_sha256`` of the unescaped text included in the loss; ``formatted_chars``; and the
    first ``error``. Hashing is sequential, so each conversation streams through a single task, one turn at a time.
    """
    schema = _AUDIT_SCHEMA.insert(
        0, pa.field("conv_id", to_arrow_type(formatted.schema["conv_id"].dataType))
    )

    def audit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        audits = (
            {"conv_id": key, **_audit_conversation(group, template)}
            for key, group in groupby(rows, itemgetter("conv_id"))
        )
        for audit_batch in batched(audits, _AUDIT_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(list(audit_batch), schema)

    return explode_ordered_segments(formatted).mapInArrow(
        audit_partition, from_arrow_schema(schema)
    )


def _audit_conversation(segments: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    buffer, error = "", None
    for segment in segments:
        formatted_chars += len(segment["text"])
        error = error or segment["error"]
        if segment["loss"]:
            text = template.unescape(segment["text"])
            loss_chars += len(text)
            loss_hash.update(text.encode())
        buffer += segment["text"]
        while turn := template.read_turn(buffer):
            role, text, buffer = turn
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
    if buffer:
        raise ValueError("a formatted conversation ends inside a turn")
    values = (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        error,
    )
    return dict(zip(_AUDIT_SCHEMA.names, values))


def _turn_sort_key() -> Column:
    return struct(
        isnull("turn").alias("unnumbered"), "turn", null_to_empty("role").alias("role")
    )


def _build_turn_segments(template: ChatTemplate) -> Column:
    text = template.escaped(col("text"))
    segments_by_role = {
        name: array(
            _make_segment(lit(role.opening)),
            _make_segment(text, role.loss_on_text),
            _make_segment(lit(role.closing), role.loss_on_closing),
        )
        for name, role in template.roles.items()
    }
    opening, separator, closing = map(lit, template.unknown)
    header = concat(opening, template.escaped(col("role")), separator)
    return _map_role(
        segments_by_role,
        array(_make_segment(header), _make_segment(text), _make_segment(closing)),
    )


def _make_segment(text: Column, loss: bool = False) -> Column:
    return struct(text.alias("text"), lit(loss).alias("loss"))


def _map_role(values_by_role: Mapping[str, Column], otherwise: Column) -> Column:
    for name, value in values_by_role.items():
        otherwise = when(col("role") == name, value).otherwise(otherwise)
    return otherwise
