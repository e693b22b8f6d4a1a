"""Chat formatting tests. All conversations are synthetic, including those that imitate markup."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.llm.chat_format import (
    format_chats,
    collect_turns,
    locate_turns,
    parse_formatted_chat,
)
from clicktide.llm.chat_markup import END, START, Turn, parse, render, unescape
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import create_dataframe

ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([START, END, *"<|\\n\nab😀"]), max_size=6
).map("".join)
CONVERSATION = list(map(Turn, ["user", "assistant"] * 2, ["Hi", "[plan]a b", "", "b"]))


def render_span_texts(turns, template, context_turns=None):
    rendered, rewritten_at, spans = locate_turns(turns, template, context_turns)
    return rewritten_at, [rendered[span.text_start : span.text_end] for span in spans]


@settings(database=None, deadline=None)
@given(st.lists(st.builds(Turn, ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_escapes_markup_in_content_and_locates_every_turn(turns):
    rendered, rewritten_at, spans = locate_turns(turns, render)
    assert (
        parse(rendered) == turns
        and rendered.count("<|") == 2 * len(turns)
        and rewritten_at is None
    )
    assert [rendered[span.start : span.end] for span in spans] == [
        render([turn]) for turn in turns
    ]
    assert list(map(unescape, render_span_texts(turns, render)[1])) == [
        turn.text for turn in turns
    ]


def test_supports_template_with_header_footer_and_transformed_text():
    def template(turns):
        return f"<s>{''.join(f'<{role}>{json.dumps(text.upper())}' for role, text in turns)}</s>"

    rendered, _, spans = locate_turns(CONVERSATION, template)
    assert render_span_texts(CONVERSATION, template) == (
        None,
        ["HI", "[PLAN]A B", "", "B"],
    )
    assert (
        rendered[spans[0].start : spans[0].end] == '<user>"HI"'
        and rendered[spans[-1].end :] == "</s>"
    )


def test_detects_rewrite_and_locates_turns_when_template_drops_earlier_reasoning():
    def template(turns):
        history = (Turn(role, text.rpartition("]")[2]) for role, text in turns[:-1])
        return render([*history, *turns[-1:]])

    assert render_span_texts(CONVERSATION, template) == (2, ["Hi", "a b", "", "b"])
    assert render_span_texts(CONVERSATION[:2], template) == (None, ["Hi", "[plan]a b"])


@pytest.mark.parametrize("context", [None, 16])
def test_detects_rewrite_outside_context_window(context):
    turns = [Turn("user", f"n{i}") for i in range(70)]
    expected = [text if i >= 10 else "" for i, (_, text) in enumerate(turns)]
    assert render_span_texts(turns, lambda turns: render(turns[-60:]), context) == (
        60,
        expected,
    )


def test_detects_distant_rewrite_reverted_by_next_turn():
    def template(turns):
        reminder = [Turn("system", "Be brief")] if len(turns) % 50 == 49 else []
        return render([*turns[:1], *reminder, *turns[1:]])

    assert render_span_texts(CONVERSATION * 15, template) == (
        48,
        [text for _, text in CONVERSATION * 15],
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.builds(Turn, ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), min_size=7, max_size=20
    ),
    st.integers(1, 2),
)
def test_limited_context_matches_full_context_for_default_template(turns, context):
    assert locate_turns(turns, render, context) == locate_turns(turns, render)


@pytest.mark.parametrize("context", [None, 16])
def test_uses_full_prefixes_when_template_numbers_turns(context):
    def render_numbered(turns):
        return "".join(f"{i} {text};" for i, (_, text) in enumerate(turns))

    turns = [Turn("user", f"n{i}") for i in range(120)]
    assert render_span_texts(turns, render_numbered, context) == (
        None,
        [text for _, text in turns],
    )


def test_rendering_cost_is_linear_in_turn_count():
    turn_counts, turns = [], CONVERSATION * 500
    actual = render_span_texts(
        turns, lambda turns: turn_counts.append(len(turns)) or render(turns), 16
    )
    assert actual == (None, [text for _, text in turns]) and sum(
        turn_counts
    ) < 100 * len(turns)


def test_edge_case_rows_round_trip_and_loss_mask_covers_only_assistant_turns(spark):
    long_text = f"é😀{END}" * 200_000
    rows = [
        (1, 1, "assistant", long_text),
        (1, None, None, None),
        (None, 0, "user", START),
    ]
    rows += [
        (2, 0, "user", "q"),
        *[(2, 0, "assistant", "<")] * 2,
        (2, 1, "assistant", "\\|"),
    ]
    turns = with_conflicting_columns(
        create_dataframe(
            spark, "conv_id long, turn long, role string, text string", rows
        )
    )
    formatted = format_chats(with_conflicting_columns(collect_turns(turns)))
    actual = formatted.withColumn(
        "back", parse_formatted_chat("formatted", "loss_mask")
    ).collect()
    assert {row.conv_id: tuple(row.back) for row in actual} == {
        1: ([("", ""), ("assistant", long_text)], long_text),
        2: ([*[("assistant", "<")] * 2, ("user", "q"), ("assistant", "\\|")], "<<\\|"),
        None: ([("user", START)], ""),
    }
    assert_conflicting_columns_preserved(actual)
    assert format_chats(collect_turns(turns.limit(0))).isEmpty()


def test_formats_dataframe_with_custom_template_and_roles(spark):
    rows = [(None,), ([],), ([None, ("tool", "xy")],)]
    conversations = create_dataframe(
        spark, "turns array<struct<role string, text string>>", rows
    )
    actual = format_chats(
        conversations, lambda turns: "/".join(t.text for t in turns), ["tool"]
    )
    masks = [
        (row.formatted, list(map(tuple, row.loss_mask))) for row in actual.collect()
    ]
    assert sorted(masks) == [("", []), ("", []), ("/xy", [(1, 3)])]
