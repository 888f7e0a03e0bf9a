"""Render conversations as training text with a loss mask, using a compiled chat template."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, struct
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from shelfscope.llm.batches import Batches, split_text_batches
from shelfscope.llm.templates import ListChunk, Template
from shelfscope.plans.compose import union_all
from shelfscope.plans.joins import lookup
from shelfscope.plans.ordering import number_rows
from shelfscope.plans.scratch import materialize_with_count

TURNS_PER_PART = 1024
# Number of extra turns a part can access on either side and at either end of its conversation.
CONTEXT_TURNS = 2

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RENDERED_TYPE = pa.struct({"text": pa.string(), "loss_spans": pa.list_(_SPAN_TYPE)})
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatFormat:
    """A template over ``messages``, each with ``role`` and ``content``, and its control strings.

    Where data spells a control string, or ends in the beginning of one, the first character is
    written as a backslash, its hexadecimal code and a semicolon. Backslashes are doubled.
    """

    template: str
    control_strings: tuple[str, ...]
    constants: Mapping[str, Any] = field(default_factory=dict)

    def compile(self) -> Template:
        if not all(
            re.match(r"[^\\;0-9a-f]", control) for control in self.control_strings
        ):
            raise ValueError(
                "a control string may not be empty or begin like part of an escape"
            )
        prefix_patterns = [
            re.escape(control[:length]) + (r"\Z" if length < len(control) else "")
            for control in self.control_strings
            for length in range(1, len(control) + 1)
        ]
        first_chars = re.escape("".join(control[0] for control in self.control_strings))
        # The leading character class lets the search skip ahead; the lookbehind checks the match.
        unsafe_pattern = re.compile(
            rf"[\\{first_chars}](?<=(?=\\|{'|'.join(prefix_patterns)}).)", re.DOTALL
        )

        def escape_match(match: re.Match) -> str:
            return r"\\" if match[0] == "\\" else rf"\{ord(match[0]):x};"

        return Template(
            self.template,
            self.constants,
            lambda text: unsafe_pattern.sub(escape_match, text),
        )


TAGGED_TURNS = ChatFormat(
    """
    {%- for message in messages -%}
        <turn><role>{{ message.role }}</role>
        {%- if message.role == learner -%}
            {% generation %}{{ message.content }}{% endgeneration %}
        {%- else -%}
            {{ message.content }}
        {%- endif -%}
        {{ '</turn>' ~ '\\n' }}
    {%- endfor -%}
    {%- if add_generation_prompt %}<turn><role>{{ learner }}</role>{% endif -%}
    """,
    control_strings=("<turn>", "</turn>", "<role>", "</role>"),
    constants={"learner": "assistant", "add_generation_prompt": False},
)
"""The default format: one tagged line per turn, with loss computed on assistant content only."""

_TAGGED_TURN_PATTERN = re.compile(r"<turn><role>(.*?)</role>(.*?)</turn>\n", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\(?:\\|([0-9a-f]+);)")


def unescape(text: str) -> str:
    """Decode the escape sequences in rendered text to recover the original data."""
    return _ESCAPE_PATTERN.sub(
        lambda match: chr(int(match[1], 16)) if match[1] else "\\", text
    )


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = TAGGED_TURNS,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, text, loss_spans)``.

    ``loss_spans`` holds the ``(start, end)`` character offsets of the template's generation blocks.
    A conversation of more than ``turns_per_part`` rows is rendered by several tasks, in consecutive
    parts that concatenate to exactly its full text and mask. To support this, the template may loop
    over ``messages`` only once and access only turns within ``CONTEXT_TURNS`` of the current turn
    or of either end; otherwise such a conversation fails the job.

    Null roles and texts become empty strings. Null turns sort last, ties are broken by role and
    text, and duplicate rows are kept. Rows with a null id form one conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    return _render(
        union_all(_build_conversation_parts(turns, turns_per_part)), chat_format
    )


def audit_formatting(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render conversations in the default format, then parse the text back and compute digests.

    Returns, per conversation: ``n_turns``, ``turns_sha256`` over each newline-terminated role and
    text, ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans, and
    ``formatted_chars``. Only multi-part conversations are shuffled again, so that their parts can
    be hashed incrementally in order.
    """
    part_dfs = _build_conversation_parts(turns, turns_per_part)
    single_part, *multi_part = (_render(df, TAGGED_TURNS) for df in part_dfs)
    multi_part = [
        df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
        for df in multi_part
    ]
    schema = from_arrow_schema(_DIGEST_SCHEMA)
    return union_all(
        df.mapInArrow(_digest_conversations, schema)
        for df in (single_part, *multi_part)
    )


def _build_conversation_parts(turns: DataFrame, turns_per_part: int) -> list[DataFrame]:
    """Return a DataFrame of single-part conversations and, if any exist, one of multi-part ones.

    Each row is one part with its ``messages``. Multi-part rows also have the message positions
    (``places``) and an ``extent``: the start and end of the part's own turns, and the total number
    of turns in the conversation.
    """
    messages = turns.selectExpr(
        "struct(bigint(conv_id) AS conv_id) AS key",
        "struct(turn IS NULL AS unnumbered, turn, "
        "coalesce(role, '') AS role, coalesce(text, '') AS content) AS message",
    )
    turn_counts = messages.groupBy("key").count()
    long_convs, n_long = materialize_with_count(
        turn_counts.where(col("count") > turns_per_part), "long"
    )
    short_conv_messages = (
        lookup(messages, long_convs, "key", "left_anti") if n_long else messages
    )
    single_part = short_conv_messages.groupBy("key.conv_id", expr("0L AS part")).agg(
        expr("sort_array(collect_list(message)) AS messages")
    )
    if not n_long:
        return [single_part]
    return [
        single_part,
        _split_into_parts(
            lookup(messages, long_convs, "key", "left_semi"), turns_per_part
        ),
    ]


def _split_into_parts(messages: DataFrame, part_size: int) -> DataFrame:
    numbered = number_rows(messages, ["key", "message"], "n")
    extents = numbered.groupBy("key").agg(
        F.min("n").alias("first"), count("*").alias("turns")
    )
    is_boundary_turn = f"least(place, turns - 1 - place) < {CONTEXT_TURNS}"
    context_radius = f"IF({is_boundary_turn}, turns, {CONTEXT_TURNS}) AS reach"
    part_range = f"greatest(place - reach, 0) div {part_size}, least(place + reach, turns - 1) div {part_size}"
    turn_range = f"part * {part_size}, least((part + 1) * {part_size}, max(turns))"
    return (
        lookup(numbered, extents, "key")
        .selectExpr("key.*", "message", "turns", "n - first AS place", context_radius)
        .withColumn("part", expr(f"explode(sequence({part_range}))"))
        .groupBy("conv_id", "part")
        .agg(
            expr("sort_array(collect_list(message)) AS messages"),
            expr("sort_array(collect_list(place)) AS places"),
            expr(f"array({turn_range}, max(turns)) AS extent"),
        )
    )


def _render(parts: DataFrame, chat_format: ChatFormat) -> DataFrame:
    template = chat_format.compile()

    def render(column: pa.Array) -> pa.Array:
        results = (
            template.render(messages=_messages(**part.as_py())) for part in column
        )
        return pa.array(
            [(result.text(), result.generated) for result in results], _RENDERED_TYPE
        )

    part_struct = struct(*parts.drop("conv_id", "part").columns)
    rendered = arrow_udf(render, from_arrow_type(_RENDERED_TYPE))(part_struct).alias(
        "rendered"
    )
    return parts.select("conv_id", "part", rendered).select(
        "conv_id", "part", "rendered.*"
    )


def _messages(
    messages: list[dict],
    places: list[int] | None = None,
    extent: list[int] | None = None,
) -> list[dict] | ListChunk:
    if extent is None:
        return messages
    start, end, n_turns = extent
    return ListChunk(n_turns, range(start, end), dict(zip(places, messages)))


def _digest_conversations(batches: Batches) -> Batches:
    parts = (
        part for batch in split_text_batches(batches) for part in batch.to_pylist()
    )
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    while chunk := list(islice(digests, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk, _DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, content in _TAGGED_TURN_PATTERN.findall(part["text"]):
            n_turns += 1
            turns_hash.update(f"{unescape(role)}\n{unescape(content)}\n".encode())
        for span in part["loss_spans"]:
            content = unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(content)
            loss_hash.update(content.encode())
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGEST_SCHEMA.names, values))
