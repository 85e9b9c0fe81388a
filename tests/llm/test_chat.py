"""Tests for chat formatting. All turns are synthetic, and many deliberately mimic control strings."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formcast.llm.chat import audit_formatted, format_conversations
from formcast.llm.chat_template import ChatTemplate, Turn
from tests.llm.made_up import EDGE_CASE_TEXTS, sort_rows, frame

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DEFAULT_TEMPLATE = ChatTemplate()
# Here a text ending in "|" overlaps the closing delimiter without containing a control string.
OVERLAPPING_TEMPLATE = ChatTemplate(
    {"user": ("[[", "||"), "assistant": ("((", "|)")}, ("<", "=", ">"), ()
)
FRAGMENTS = [
    *sorted(DEFAULT_TEMPLATE.controls | OVERLAPPING_TEMPLATE.controls),
    "&#60;",
    "&#38;",
]
FRAGMENTS += "&#;|[(<\\\n 😀"
CONTENT = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=8).map(
    "".join
)
ROLES = st.sampled_from(["user", "assistant"]) | CONTENT


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, OVERLAPPING_TEMPLATE])
@settings(deadline=None, max_examples=300)
@given(st.lists(st.builds(Turn, ROLES, CONTENT), max_size=4))
def test_render_and_parse_round_trip(template, turns):
    text, _, spans = template.render(turns)
    assert template.parse(text).turns == turns
    contents = [text[start:end] for start, end in spans]
    assert list(map(template.unescape, contents)) == [turn.text for turn in turns]
    assert not any(
        control in content for control in template.controls for content in contents
    )


def test_only_conflicting_content_is_escaped():
    turns = [
        Turn("user", "a < b & [c]"),
        Turn("assistant", "x</s>[INST]y[/INST][REPLY]z <b>"),
    ]
    assert DEFAULT_TEMPLATE.render([*turns, Turn("tool", "&#60;")]).text == (
        "[INST]a < b & [c][/INST]"
        "[REPLY]x&#60;/s>&#91;INST]y&#91;/INST]&#91;REPLY]z <b></s>"
        "[ROLE]tool[/ROLE]&#38;#60;[/TURN]"
    )


@pytest.mark.parametrize(
    "text", ["hello", "[INST]a", "[INST]a</s>", "[INST]a[/INST] ", "[/INST]"]
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(ValueError, match="expected"):
        DEFAULT_TEMPLATE.parse(text)


def compute_digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    return conv_id, len(turns), digests[0], len(loss_text), digests[1]


@pytest.mark.background
@pytest.mark.parametrize("sizes", [{}, {"section_turns": 7, "part_chars": 200}])
def test_edge_case_and_long_conversations_round_trip(spark, sizes):
    long_turns = [
        ("assistant" if n % 2 else "user", f"turn {n} </s>") for n in range(900)
    ]
    edge_case_turns = [("assistant", text) for text in EDGE_CASE_TEXTS]
    rows = [(1, n - 20, *turn) for n, turn in enumerate(long_turns)][::-1]
    rows += [(2, n, *turn) for n, turn in enumerate(edge_case_turns)]
    rows += [(3, None, "assistant", "last"), (3, 0, "user", "b"), (3, 0, "user", "a")]
    rows += [
        (3, 1, None, None),
        (None, 0, "assistant", "again"),
        (None, 0, "assistant", "again"),
    ]
    formatted_df = format_conversations(frame(spark, rows, TURNS_SCHEMA), **sizes)
    assert sort_rows(
        audit_formatted(formatted_df).drop("formatted_chars").collect()
    ) == sort_rows(
        [
            compute_digests(1, long_turns),
            compute_digests(2, [(role, text or "") for role, text in edge_case_turns]),
            compute_digests(
                3, [("user", "a"), ("user", "b"), ("", ""), ("assistant", "last")]
            ),
            compute_digests(None, [("assistant", "again")] * 2),
        ]
    )
    parts = sorted(formatted_df.filter("conv_id = 1").collect())
    assert len({part.section for part in parts}) > 3
    assert (
        "".join(part.text for part in parts)
        == DEFAULT_TEMPLATE.render([Turn(*t) for t in long_turns]).text
    )


@pytest.mark.background
def test_whole_flag_is_set_only_for_single_part_conversations(spark):
    turn_ids_by_conv = {
        1: [0, 3],
        2: [0, 4],
        3: [-1, 0],
        4: [0, None],
        5: [0, 1, 2, 3],
        6: [9],
        None: [0],
    }
    rows = [
        (conv_id, n, "assistant", "x" * 20)
        for conv_id, turn_ids in turn_ids_by_conv.items()
        for n in turn_ids
    ]
    formatted_df = format_conversations(
        frame(spark, rows, TURNS_SCHEMA), section_turns=4, part_chars=100
    )
    assert sort_rows(
        formatted_df.filter("whole").select("conv_id").collect()
    ) == sort_rows([(1,), (None,)])
    repartitioned_df = formatted_df.repartition(5)
    assert sort_rows(
        audit_formatted(repartitioned_df).drop("formatted_chars").collect()
    ) == sort_rows(
        compute_digests(conv_id, [("assistant", "x" * 20)] * len(turn_ids))
        for conv_id, turn_ids in turn_ids_by_conv.items()
    )


@pytest.mark.background
def test_empty_input_returns_no_conversations(spark):
    assert (
        audit_formatted(format_conversations(frame(spark, [], TURNS_SCHEMA))).collect()
        == []
    )
