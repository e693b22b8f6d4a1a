"""Apply any chat template to training conversations and locate each turn's span in the output.

The template is treated as a black-box function from turns to text. Turns are rendered
incrementally, and the text that each one appends is its span. The turn's content is located by
rendering two different placeholders and diffing the outputs. If an output does not start with the
previous one, the template rewrites history: the model would be trained on a different context
than it sees at inference time.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clicktide.functions.arrow_rows import python_values
from clicktide.llm.chat_markup import Turn, parse, render, unescape
from clicktide.llm.lookups import unused_column_name
from clicktide.llm.texts import sanitize_text

_OPENING_TURNS = 2
_CONVERSATION_BATCH_SIZE = 256
_RENDERED_SCHEMA = """formatted string, rewritten_at int,
    turn_spans array<struct<role string, start int, end int, text_start int, text_end int>>"""

Template = Callable[[Sequence[Turn]], str]


class Span(NamedTuple):
    """Offsets of a turn including its markup, and of its text alone. End offsets are exclusive."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


def collect_turns(
    turns_df: DataFrame,
    *,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Group by ``conv_id`` (including null) into an ordered ``turns`` array of role/text structs.

    A null role or text becomes an empty string. A null ``turn`` sorts first, ties are broken by
    role and text, and duplicate rows are kept. Each conversation becomes one training example, so
    like any document it must fit in a task's memory.
    """
    message = F.struct(
        sanitize_text(role).alias("role"), sanitize_text(text).alias("text")
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.col(turn).alias("at"), message.alias("said")))
    )
    return turns_df.groupBy(conv_id).agg(sorted_turns["said"].alias("turns"))


def format_chats(
    conversations_df: DataFrame,
    template: Template = render,
    trained_roles: Sequence[str] = ("assistant",),
    turns: str = "turns",
    context_turns: int | None = None,
) -> DataFrame:
    """Add the ``formatted``, ``turn_spans``, ``loss_mask`` and ``rewritten_at`` columns.

    Offsets are in code points. The loss mask holds the ``start`` and ``end`` of the text of each
    turn from ``trained_roles``, excluding markup. ``rewritten_at`` is the zero-based index of the
    first turn that changed earlier output, or null. Spans always refer to the final text.

    Every full prefix is rendered, so run time is quadratic in the number of turns. If the template
    has a known bounded lookback, ``context_turns`` makes it linear; see ``locate_turns``.

    ``template`` must be deterministic and accept any prefix, including the empty one. A null turns
    array, role or text is treated as empty. Texts are never truncated. Each input row, including
    duplicates, produces one output row, so empty input gives empty output. No shuffle is needed.
    """
    if context_turns is not None and context_turns < 1:
        raise ValueError("context_turns must be at least 1")

    def render_conversation(raw_turns: list | None) -> tuple:
        filled_turns = (turn or Turn("", "") for turn in raw_turns or ())
        normalized_turns = [
            Turn(turn.role or "", turn.text or "") for turn in filled_turns
        ]
        return locate_turns(normalized_turns, template, context_turns)

    temp_name = unused_column_name(conversations_df, "rendering")
    rendered_col = F.col(temp_name)
    trained_spans = F.filter(
        rendered_col["turn_spans"], lambda span: span.role.isin(list(trained_roles))
    )
    new_columns = {
        field: rendered_col[field]
        for field in ("formatted", "turn_spans", "rewritten_at")
    }
    new_columns["loss_mask"] = F.transform(
        trained_spans,
        lambda span: F.struct(
            span.text_start.alias("start"), span.text_end.alias("end")
        ),
    )
    rendered_df = conversations_df.withColumn(
        temp_name, _map_conversations(render_conversation, _RENDERED_SCHEMA, turns)
    )
    return rendered_df.withColumns(new_columns).drop(temp_name)


def parse_formatted_chat(formatted: Column | str, loss_mask: Column | str) -> Column:
    """Parse the default template's output into a struct of ``turns`` and unescaped ``loss_text``.

    This shows, from the output alone, what a model would read and which text it would train on.
    """

    def parse_row(row: tuple) -> tuple:
        text, mask = row
        return parse(text), "".join(unescape(text[start:end]) for start, end in mask)

    return_ddl = "turns array<struct<role string, text string>>, loss_text string"
    return _map_conversations(parse_row, return_ddl, F.struct(formatted, loss_mask))


def locate_turns(
    turns: Sequence[Turn], template: Template, context_turns: int | None = None
) -> tuple[str, int | None, list[Span]]:
    """Return the full text, the index of the first turn to rewrite history (or None) and the spans.

    With ``context_turns``, each full prefix is replaced by the opening turns plus at least that
    many recent turns. If the increments do not concatenate to the full text, this falls back to
    full prefixes. A rewrite beyond that context can go undetected if a later turn reverts it.
    """
    full_text = template(turns)
    empty_render = template([])
    # A suffix common to every output, such as an EOS token, does not belong to any turn.
    footer = empty_render[
        len(empty_render) - _common_suffix_length(empty_render, full_text) :
    ]
    for context_size in sorted(
        {min(context_turns or len(turns), len(turns)), len(turns)}
    ):
        spans, start = [], len(empty_render) - len(footer)
        segments = [empty_render[:start]]
        for turn, delta, prefix_len, suffix_len in _render_incrementally(
            turns, template, footer, context_size
        ):
            end = start + len(delta)
            spans.append(
                Span(turn.role, start, end, start + prefix_len, end - suffix_len)
            )
            segments.append(delta)
            start = end
        if len(spans) == len(turns) and "".join(segments) == full_text.removesuffix(
            footer
        ):
            return full_text, None, spans
    return (
        full_text,
        len(spans),
        list(_spans_from_full_render(turns, template, full_text)),
    )


def _render_incrementally(
    turns: Sequence[Turn], template: Template, footer: str, context_size: int
) -> Iterator[tuple[Turn, str, int, int]]:
    """Yield each turn, the output it appends, and the lengths of its leading and trailing markup.

    Stops at the first turn that rewrites history.
    """
    history: list[Turn] = []

    def render_body(*extra_turns: Turn) -> str:
        return template([*history, *extra_turns]).removesuffix(footer)

    previous = render_body()
    for turn in turns:
        if len(history) == _OPENING_TURNS + 2 * context_size:
            del history[_OPENING_TURNS:-context_size]
            previous = render_body()
        if not (current := render_body(turn)).startswith(previous):
            return
        delta = current[len(previous) :]
        yield turn, delta, *_markup_lengths(
            delta, lambda text: render_body(Turn(turn.role, text))[len(previous) :]
        )
        history.append(turn)
        previous = current


def _spans_from_full_render(
    turns: Sequence[Turn], template: Template, full_text: str
) -> Iterator[Span]:
    """Locate each turn by substituting placeholders for its text in the full conversation.

    Each span ends where its text ends, so it excludes trailing markup.
    """
    start = 0
    for i, (role, _) in enumerate(turns):
        preceding, following = turns[:i], turns[i + 1 :]
        prefix_len, suffix_len = _markup_lengths(
            full_text, lambda text: template([*preceding, Turn(role, text), *following])
        )
        text_start, end = (
            (prefix_len, len(full_text) - suffix_len)
            if prefix_len + suffix_len < len(full_text)
            else (start, start)
        )
        yield Span(role, min(start, text_start), end, text_start, end)
        start = end


def _markup_lengths(
    output: str, render_with_text: Callable[[str], str]
) -> tuple[int, int]:
    """Return the lengths of ``output`` before and after the turn's text, which may be absent."""
    probe_a = render_with_text("a")
    probe_b = render_with_text("b")
    prefix_len = min(
        _common_prefix_length(probe_a, probe_b), _common_prefix_length(probe_a, output)
    )
    return prefix_len, min(
        _common_suffix_length(probe_a, probe_b),
        _common_suffix_length(probe_a, output),
        len(output) - prefix_len,
    )


def _common_prefix_length(left: str, right: str) -> int:
    lengths = range(1, min(len(left), len(right)) + 1)
    return bisect_left(
        lengths, True, key=lambda length: not left.startswith(right[:length])
    )


def _common_suffix_length(left: str, right: str) -> int:
    lengths = range(1, min(len(left), len(right)) + 1)
    return bisect_left(
        lengths, True, key=lambda length: not left.endswith(right[-length:])
    )


def _map_conversations(func: Callable, return_ddl: str, column: Column | str) -> Column:
    schema = StructType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(schema)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _CONVERSATION_BATCH_SIZE):
                values = python_values(batch[start : start + _CONVERSATION_BATCH_SIZE])
                yield pa.array(list(map(func, values)), arrow_type)

    return F.arrow_udf(map_batches, schema)(column)
