"""Format conversations with any chat template and locate each turn's span in the output.

The template is treated as a black box that maps turns to a string. It is applied to successively
longer prefixes of the conversation, and whatever each output appends to the previous one is the new
turn's span. Re-rendering the turn with placeholder text locates its text within that span. If an
output does not start with the previous one, the template has rewritten history. This is flagged,
and the texts are located in the final output instead.

Conversations are rendered in parts of `turns_per_part` turns so that long ones are distributed
across the cluster. Each part is rendered with `context_turns` turns of context on either side, then
trimmed to its own turns. Concatenating the parts reproduces the full output as long as the template
does not read or rewrite beyond that context. Each part boundary is validated from both sides.
"""

import hashlib
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
)

from quoteloom.llm import chat_template
from quoteloom.llm.batches import common_prefix_length, text_or_empty, slice_texts
from quoteloom.llm.chat_template import Turn
from quoteloom.operators.sequences import (
    SequenceSpec,
    apply_with_skew_handling,
    find_crowds,
    running_sum,
    with_running,
)

Template = Callable[[Sequence[Turn]], str]

_SPAN_ARROW_TYPE = pa.struct(
    {"position": pa.int64(), "role": pa.string(), "loss": pa.bool_()}
    | dict.fromkeys(("start", "text_start", "text_end", "end"), pa.int32())
)
_RENDERED_ARROW_TYPE = pa.struct(
    {"formatted": pa.string(), "spans": pa.list_(_SPAN_ARROW_TYPE)}
    | dict.fromkeys(("rewritten", "seamless"), pa.bool_())
)
_RENDERED_SCHEMA = """formatted string, spans array<struct<position: long, role: string,
    loss: boolean, start: int, text_start: int, text_end: int, end: int>>, rewritten boolean,
    seamless boolean"""
_DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, rewritten boolean"""
# The placeholders must differ at both ends and should not need escaping in any template.
_PLACEHOLDER_TEXTS = ("0", "1")
_ROWS_PER_BATCH = 256


class _RenderResult(NamedTuple):
    """Rendered output with (start, text start, text end, end) offsets for each turn."""

    output: str
    places: list[tuple[int, int, int, int]]
    rewritten: bool

    def cut_before(self, turn_idx: int) -> tuple[str, str]:
        start = self.places[turn_idx][0]
        return self.output[:start], self.output[start:]


def format_chats(
    turns_df: DataFrame,
    template: Template = chat_template.render,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 64,
    context_turns: int = 2,
) -> DataFrame:
    """Render (`conv_id`, `turn`, `role`, `text`) rows into one row per `conv_id` and `part`.

    Each row has the `formatted` string, a `rewritten` flag for templates that rewrite history, and
    `spans`. A span holds a turn's zero-based `position`, `role`, `start` and `end`, plus the
    `text_start` to `text_end` range, which is included in the loss mask if `loss` is set. Offsets
    are in code points, relative to the part. Text omitted by the template has an empty span.
    `seamless` is false if the template depends on turns outside the context, e.g. by numbering
    them. In that case the parts do not concatenate to the full output, and `context_turns` or
    `turns_per_part` must be increased.

    A null text or role is treated as empty. Rows are ordered by turn (nulls last), role and text,
    and duplicates are kept as separate turns. Rows with a null `conv_id` are dropped, other columns
    are ignored, and empty input returns no rows.
    """
    if not 0 < context_turns <= turns_per_part:
        raise ValueError("context_turns must be from 1 to turns_per_part")

    def render_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_BATCH):
                parts = batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
                rendered = [
                    _render_part(part, template, loss_roles, context_turns)
                    for part in parts
                ]
                yield pa.array(rendered, _RENDERED_ARROW_TYPE)

    position = col("position")
    first_part, owner_part, last_part = (
        floor(greatest(position + offset, lit(0)) / turns_per_part)
        for offset in (-context_turns, 0, context_turns)
    )
    turn_struct = struct(
        position, (col("part") == owner_part).alias("own"), "role", "text"
    )
    return (
        _with_positions(turns_df)
        .withColumn("part", explode(sequence(first_part, last_part)))
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list(turn_struct)).alias("turns"))
        .filter(array_contains("turns.own", True))
        .withColumn("rendered", arrow_udf(render_parts, _RENDERED_SCHEMA)("turns"))
        .select("conv_id", "part", "rendered.*")
    )


def audit_formatted_chats(parts_df: DataFrame) -> DataFrame:
    """Compute counts and checksums for `format_chats` output rendered with the default template.

    Returns one row per `conv_id` with `n_turns` and `turns_sha256` for the parsed turns (role,
    newline, text, newline), `loss_chars` and `loss_sha256` for the unescaped text in the loss mask,
    `formatted_chars` and `rewritten`. Hashing is sequential, so each conversation's parts are
    streamed in order. A missing or duplicate part in the sequence fails the job.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row_slice in slice_texts(batch["formatted"])
            for row in batch[row_slice].to_pylist()
        )
        results = (
            _digest_conversation(*group)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        while result_batch := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(result_batch)

    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(compute_digests, _DIGEST_SCHEMA)


def _with_positions(turns_df: DataFrame) -> DataFrame:
    normalized_df = turns_df.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    numbered_df = apply_with_skew_handling(
        normalized_df,
        SequenceSpec(["conv_id"], ["unnumbered", "turn", "role", "text"]),
        # Text lengths vary, so size tasks by bytes rather than by row count.
        find_crowds(normalized_df, "conv_id")._replace(tasks=None, block_tasks=None),
        lambda df, spec: with_running(df, spec, through=running_sum(lit(1))),
    )
    return numbered_df.select(
        "conv_id", (col("through") - 1).alias("position"), "role", "text"
    )


def _render_part(
    rows: list[dict],
    template: Template,
    loss_roles: Collection[str],
    context_turns: int,
) -> dict:
    turns = [(row["role"], row["text"]) for row in rows]
    owned_indices = [idx for idx, row in enumerate(rows) if row["own"]]
    start = owned_indices[0]
    stop = owned_indices[-1] + 1
    rendered = _render(turns, template)

    def render_boundary(boundary: int) -> tuple[str, str]:
        context = turns[boundary - context_turns : boundary + context_turns]
        return _render(context, template).cut_before(context_turns)

    matches_previous = (
        start == 0 or render_boundary(start)[0] == rendered.cut_before(start)[0]
    )
    matches_next = (
        stop == len(rows) or render_boundary(stop)[1] == rendered.cut_before(stop)[1]
    )
    base_offset = rendered.places[start][0]
    spans = [
        (
            row["position"],
            row["role"],
            row["role"] in loss_roles,
            *(offset - base_offset for offset in offsets),
        )
        for row, offsets in zip(rows[start:stop], rendered.places[start:stop])
    ]
    return {
        "formatted": rendered.output[base_offset : rendered.places[stop - 1][-1]],
        "spans": spans,
        "rewritten": rendered.rewritten,
        "seamless": matches_previous and matches_next,
    }


def _render(turns: list[Turn], template: Template) -> _RenderResult:
    """Render turns incrementally, falling back to `_render_rewritten` if earlier output changes."""
    prev_output, spans = "", []
    for count in range(1, len(turns) + 1):
        output = template(turns[:count])
        if not output.startswith(prev_output):
            return _render_rewritten(turns, template)
        text_span = _locate_text(turns[:count], count - 1, template, output)
        spans.append(
            (len(prev_output), *(text_span or (len(output), len(output))), len(output))
        )
        prev_output = output
    return _RenderResult(prev_output, spans, rewritten=False)


def _render_rewritten(turns: list[Turn], template: Template) -> _RenderResult:
    """Locate turn spans in the final output of a template that rewrites history.

    Each span includes whatever remains of the suffix its turn had when rendered as the last turn.
    """
    output, start, spans = template(turns), 0, []
    text_spans = [
        _locate_text(turns, turn_idx, template, output)
        for turn_idx in range(len(turns))
    ]
    for count, text_span in enumerate(text_spans, 1):
        text_span = text_span or (start, start)
        end = max(start, text_span[1]) if count < len(turns) else len(output)
        next_start = next((span[0] for span in text_spans[count:] if span), len(output))
        partial_output = template(turns[:count])
        if last_span := _locate_text(
            turns[:count], count - 1, template, partial_output
        ):
            end += common_prefix_length(
                _to_code_points(partial_output[last_span[1] :]),
                _to_code_points(output[end:next_start]),
            )
        spans.append((start, *text_span, end))
        start = end
    return _RenderResult(output, spans, rewritten=True)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _locate_text(
    turns: list[Turn], turn_idx: int, template: Template, output: str
) -> tuple[int, int] | None:
    """Find a turn's text span in `output` by diffing two renders with placeholder text."""
    first, second = (
        template(
            [*turns[:turn_idx], (turns[turn_idx][0], text), *turns[turn_idx + 1 :]]
        )
        for text in _PLACEHOLDER_TEXTS
    )
    if first == second:
        return None
    first_points = _to_code_points(first)
    second_points = _to_code_points(second)
    prefix_len = common_prefix_length(first_points, second_points)
    suffix_len = common_prefix_length(
        first_points[prefix_len:][::-1], second_points[prefix_len:][::-1]
    )
    prefix = first[:prefix_len]
    suffix = first[len(first) - suffix_len :]
    if not (output.startswith(prefix) and output[len(prefix) :].endswith(suffix)):
        return None
    return len(prefix), len(output) - len(suffix)


def _digest_conversation(conv_id: int, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    rewritten = False
    for expected_idx, part in enumerate(parts):
        if part["part"] != expected_idx:
            raise ValueError(f"conversation {conv_id} lacks or repeats a part")
        formatted = part["formatted"]
        for role, text in chat_template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in filter(itemgetter("loss"), part["spans"]):
            text = chat_template.unescape(
                formatted[span["text_start"] : span["text_end"]]
            )
            loss_hash.update(text.encode())
            loss_chars += len(text)
        formatted_chars += len(formatted)
        rewritten |= part["rewritten"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "rewritten": rewritten,
    }
