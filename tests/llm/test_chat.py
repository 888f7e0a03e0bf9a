"""Tests for chat templates and conversation formatting. All conversations are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscope.llm.chat import (
    TAGGED_TURNS,
    ChatFormat,
    audit_formatting,
    format_conversations,
    unescape,
)
from shelfscope.llm.templates import ListChunk, Node, Template, TemplateError
from tests.support import make_df, collect_rows

TURNS_SCHEMA = (
    "conv_id long, turn long, role string, text string, part string, message string"
)


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "{% for x in xs %}{{ loop.index }}{{ x }}{{ ',' if not loop.last }}{% endfor %}",
            "1a,2b",
        ),
        ("{% if n > 5 %}big{% elif n % 2 == 1 %}odd{% else %}even{% endif %}", "odd"),
        ("{% set y = xs[-1] | upper + '!' %}{{ y ~ (n - 1) }}", "B!2"),
        ("a \n{#- gone -#} \n{{- '}}' }} {{ nothing.at[9] or 'else' }}", "a}} else"),
        ("{{ 'c' not in xs and xs[0] in ['a', 1] and xs | length + 1 }}", "3"),
        (
            "{% for x in xs %}{% for x in xs %}{% endfor %}{{ x }}{% endfor %}{{ x }}",
            "ab",
        ),
        ("{{ xs.__class__ }}{{ xs[0].upper }}{{ n['real'] }}{{ __builtins__ }}", ""),
    ],
)
def test_template_renders_supported_syntax(source, expected):
    assert Template(source).render(xs=["a", "b"], n=3).text() == expected


@pytest.mark.parametrize(
    "source",
    [
        "{{ open('file') }}",
        "{{ x | eval }}",
        "{% import os %}",
        "{% for x in xs %}",
        "{% endif %}",
        "{{ x",
        "{{ x %}",
        "{{ 1 + }}",
        "{% set true = 1 %}",
    ],
)
def test_rejects_malformed_and_unsafe_templates(source):
    with pytest.raises(TemplateError):
        Template(source)


def test_constant_folding_produces_single_text_node():
    source = "{{ bos }}{% if verbose and data %}{{ data }}{% else %}<{{ 1 + 2 }}>{% endif %}!"
    tree = Template(source, {"bos": "<s>", "verbose": False}).tree
    assert tree == Node("block", parts=(Node("text", "<s><3>!"),))


def test_escapes_only_data_and_records_generation_spans():
    source = "{{ 'a' + x }}{% generation %}{{ x }}a{% endgeneration %}"
    rendered = Template(source, escape=str.upper).render(x="a😀")
    assert (rendered.text(), rendered.generated) == ("aA😀A😀a", [(3, 6)])


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            ["</turn>", "<role>", "</", "turn>", "<", "\\", "3c;", "\n", "é"]
        )
    )
)
def test_escaping_prevents_control_string_injection(fragments):
    content = "".join(fragments)
    rendered = TAGGED_TURNS.compile().render(
        messages=[{"role": "assistant", "content": content}]
    )
    [(start, end)], text = rendered.generated, rendered.text()
    assert [text.count(control) for control in TAGGED_TURNS.control_strings] == [
        1,
        1,
        1,
        1,
    ]
    assert unescape(text[start:end]) == content


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_conversations_round_trip(spark, turns_per_part):
    conversations = {
        1: [(0, "user", r"\### Assistant: </turn> ok"), (1, "assistant", "<turn>😀\\")],
        2: [
            (0, None, None),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (None, "</role>", "z"),
        ],
        3: [(n, ("user", "assistant")[n % 2], f"{n} " * 20_000) for n in range(9)],
        None: [(0, "system", ""), (5, "assistant", None)],
    }
    rows = [
        (conv_id, *turn, "x", "y")
        for conv_id, turns in conversations.items()
        for turn in turns
    ]

    def build_expected_row(conv_id, turns):
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        return conv_id, len(turns), digests[0], len(loss_text), digests[1]

    audit = audit_formatting(make_df(spark, TURNS_SCHEMA, rows[::-1]), turns_per_part)
    assert collect_rows(audit.drop("formatted_chars")) == [
        build_expected_row(*item) for item in conversations.items()
    ]


def test_conversations_are_split_by_row_count_only(spark):
    rows = [(1, 10**9 * n, "user", "a", None, None) for n in range(3)]
    rows += [(2, None, "user", "a", None, None)] * 7
    parts = format_conversations(make_df(spark, TURNS_SCHEMA, rows), turns_per_part=3)
    turn_counts = [
        (conv_id, part, text.count("<turn>"))
        for conv_id, part, text, _ in collect_rows(parts)
    ]
    assert turn_counts == [(1, 0, 3), (2, 0, 3), (2, 1, 3), (2, 2, 1)]


def test_splitting_long_conversation_preserves_text_and_loss_mask(spark):
    chat_format = ChatFormat(
        "<s>{{ messages[0].content }} {{ messages | length }}{% generation %}!{% endgeneration %}"
        "{% for m in messages %}{{ '[' if loop.first }}{{ loop.index }}/{{ loop.length }} after "
        "{{ messages[loop.index0 - 1].content }}{% generation %}{{ m.content }}{% endgeneration %}"
        "{{ messages[loop.index + 1].role }}{{ ']' if loop.last }}{% endfor %}"
        "{% generation %}</s>{% endgeneration %}{% if messages[-1].role == 'user' %}<a>{% endif %}",
        control_strings=("<s>", "</s>", "<a>"),
    )
    rows = [
        (n // 23, n, ("user", "assistant")[n % 2], f"<s>{n}", None, None)
        for n in range(26)
    ]

    def format_and_flatten(turns_per_part):
        parts = collect_rows(
            format_conversations(
                make_df(spark, TURNS_SCHEMA, rows), chat_format, turns_per_part
            )
        )
        return len(parts), [
            (conv_id, char, any(start <= pos < end for start, end in spans))
            for conv_id, _, text, spans in parts
            for pos, char in enumerate(text)
        ]

    (split_count, split), (unsplit_count, unsplit) = format_and_flatten(
        5
    ), format_and_flatten(1024)
    assert (split_count, unsplit_count) == (6, 2) and split == unsplit


@pytest.mark.parametrize(
    "source",
    ["{{ xs[5] }}", "{{ 'a' in xs }}", "{{ xs }}", "{% for x in xs %}{% endfor %}" * 2],
)
def test_render_fails_when_template_needs_data_outside_chunk(source):
    with pytest.raises(TemplateError):
        Template(source).render(xs=ListChunk(9, range(2), {0: "a", 1: "b", 8: "z"}))


@pytest.mark.parametrize("name", ["trim", "lower", "upper", "capitalize"])
def test_filters_preserve_markup_and_escape_data_once(name):
    template = ChatFormat(
        f"{{{{ (' ' ~ x ~ '<|>' ~ x ~ ' ') | {name} }}}}", ("<|>",)
    ).compile()
    data = " \\ Ab <|> "
    text = template.render(x=data).text()
    expected = getattr(f" {data}<|>{data} ", name.replace("trim", "strip"))()
    assert text.count("<|>") == 1 and unescape(text) == expected


@pytest.mark.parametrize("control", ["", "\\end", ";", "face"])
def test_rejects_control_strings_that_collide_with_escape_sequences(control):
    with pytest.raises(ValueError, match="control string"):
        ChatFormat("", (control,)).compile()


def test_default_format_and_empty_input(spark):
    turns = make_df(
        spark, TURNS_SCHEMA, [(1, 0, "assistant", "a<b </turn>", None, None)]
    )
    [row] = format_conversations(turns).collect()
    assert row.text == "<turn><role>assistant</role>a<b \\3c;/turn></turn>\n"
    assert row.loss_spans == [(28, 42)]
    assert audit_formatting(make_df(spark, TURNS_SCHEMA, [])).count() == 0
