"""Tests for the template compiler and for round-tripping formatted conversations."""

import ast
import random

import pytest
from pyspark.sql import functions as F

from larder.llm import chat
from larder.llm.template_syntax import Loop, Output, TemplateError, parse
from larder.llm.templates import compile_template, fold_constants
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import frame

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

# All chat turns in this file are synthetic.
MESSAGES = [
    {"role": "user", "content": " hi "},
    {"role": "assistant", "content": "🙂!"},
]


def render(source: str, **constants):
    return compile_template(source, ["messages"], constants)({"messages": MESSAGES})


def collect_samples(samples_df):
    formatted = F.col("formatted")
    loss_texts = chat.extract_loss_texts(formatted, F.col("loss_spans"))
    parsed_df = samples_df.withColumns(
        {"turns": chat.parse_turns(formatted), "trained": loss_texts}
    )
    return parsed_df.orderBy("conv_id", "block", "part").collect()


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("a {# note #} {{- 1 + 2 -}} \n b", "a 3b"),
        ("{{ '}}' + \"%}\" }}", "}}%}"),
        ("{{ upper(trim(messages[0].content)) }}{{ length(messages[1:]) }}", "HI1"),
        (
            "{{ messages[-1]['role'] }}{{ messages[9].role }}{{ messages[0].age }}",
            "assistant",
        ),
        (
            "{% for m in messages %}{{ '.' if loop.last else m.role }}{% endfor %}",
            "user.",
        ),
        ("{% for n in [5, 7, 9] %}{{ n - loop.index0 % 2 }}{% endfor %}", "569"),
        (
            "{% if not messages %}a{% elif 'x' in ['x'] and messages %}b{% else %}c{% endif %}",
            "b",
        ),
        ("{{ messages[0].name or 'nobody' }}", "nobody"),
        (
            "{{ 'a | b' + messages[0].content | trim | upper + ' c\nd' }}",
            "a | bHI c\nd",
        ),
        (
            "{{ messages[0].name is defined }} {{ messages is not none and true }}",
            "False True",
        ),
        (
            "{% if messages %}{% set rest = messages[1:] %}{% endif %}{{ rest | length }}",
            "1",
        ),
        (
            "{% set n = 1 %}{% for m in 'ab' %}{% set n = n + 1 %}{{ n }}{% endfor %}{{ n }}",
            "221",
        ),
        ("{% if sign is not defined %}{% set sign = '>' %}{% endif %}{{ sign }}", ">"),
        (
            "{{ messages.__class__ }}{{ messages[0].role.__len__ }}{{ messages[0].keys }}",
            "",
        ),
    ],
)
def test_renders_supported_template_syntax(source, text):
    assert render(source).text == text


@pytest.mark.parametrize(
    "source",
    [
        "{{ __import__('os') }}",
        "{{ messages[0].role.format(1) }}",
        "{{ [x for x in messages] }}",
        "{{ (lambda: 1) }}",
        "{{ 'a' * 10 ** 10 }}",
        "{{ f'{messages}' }}",
        "{{ unknown }}",
        "{{ messages | __class__ }}",
        "{{ messages.clear() }}",
        "{{ messages is callable }}",
        "{% set messages[0].role = 'x' %}",
        "{{ 1 + }}",
        "{{ 1",
        "{% include 'x' %}",
        "{% if messages %}",
        "{% endfor %}",
    ],
)
def test_rejects_forbidden_or_malformed_templates_at_compile_time(source):
    with pytest.raises(TemplateError):
        compile_template(source, ["messages"], {})


def test_folds_constants_and_eliminates_dead_branches():
    source = "{{ bos + '!' }} {% if loud %}{{ x }}{% else %}a{% endif %}"
    source += "{% for m in x %}{% endfor %}"
    output_node, loop_node = fold_constants(
        parse(source), {"bos": "<s>", "loud": False}
    )
    assert (
        isinstance(output_node, Output)
        and ast.literal_eval(output_node.value) == "<s>! a"
    )
    assert isinstance(loop_node, Loop)
    assert render("{% for x in [1] %}{{ x }}{% endfor %}{{ x }}", x=2).text == "12"


def test_reassigned_constant_is_reset_between_renders():
    source = "{% if messages %}{% set sign = sign + '!' %}{% endif %}{{ sign }}"
    compiled = compile_template(source, ["messages"], {"sign": ">"})
    texts = [
        compiled({"messages": messages}).text for messages in (MESSAGES, [], MESSAGES)
    ]
    assert texts == [">!", ">", ">!"]


def test_rejected_conversation_is_retained_with_error_message(spark):
    role_check = "{% if messages[0].role != 'user' %}{{ raise_exception('user first') }}{% endif %}"
    strict_format = chat.TAGGED_CHAT_FORMAT._replace(
        template=role_check + "{{ messages[0].content }}"
    )
    turns_df = frame(
        spark, TURNS_SCHEMA, [(1, 0, "user", "hi"), (2, 0, "assistant", "hello")]
    )
    samples_df = chat.format_conversations(turns_df, strict_format).select(
        "conv_id", "formatted", "refusal"
    )
    assert sorted(samples_df.collect()) == [(1, "hi", None), (2, None, "user first")]


def test_generation_spans_use_code_point_offsets():
    inner = "{% generation %}{{ messages[1].content }}{% endgeneration %}"
    outer = "{% generation %}a" + inner + "{% endgeneration %}"
    assert render(f"é{inner}-{outer}").spans == [(1, 3), (4, 7)]


def test_turns_and_loss_texts_round_trip_with_embedded_control_strings(spark):
    rng = random.Random(1)
    fragments = [
        *chat.TAGGED_CHAT_FORMAT.control_strings,
        *"\\\\<|>[/s\n🙂$1",
        "<|role",
        "{{ bos }}",
    ]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(300)
    ]
    texts = [*EDGE_CASE_TEXTS, *adversarial_texts, "long\\" * 400_000]
    roles = ["user", "assistant", "assistant", "system", None, "user<|text|></s>"]
    turns = [(i % 40, i, rng.choice(roles), text) for i, text in enumerate(texts)]
    rows = collect_samples(
        chat.format_conversations(
            with_conflicting_columns(frame(spark, TURNS_SCHEMA, turns[::-1]))
        )
    )
    assert [row.conv_id for row in rows] == list(range(40))
    for row in rows:
        expected_turns = [
            (role or "", text or "")
            for conv_id, _, role, text in turns
            if conv_id == row.conv_id
        ]
        assert list(map(tuple, row.turns)) == expected_turns
        assert row.trained == [
            text for role, text in expected_turns if role == "assistant"
        ]
        assert (
            row.formatted.count("</s>") == row.n_turns and "[INST]" not in row.formatted
        )


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    turns = [
        (None, None, "a", "z"),
        (None, 1, "b", "y"),
        (None, 1, "b", "y"),
        (None, 1, "a", "x"),
    ]
    (row,) = collect_samples(
        chat.format_conversations(frame(spark, TURNS_SCHEMA, turns))
    )
    assert row.conv_id is None and [turn.text for turn in row.turns] == list("xyyz")
    assert row.formatted.startswith("<s><|role|>a<|text|>x</s>\n<|role|>b")
    assert chat.format_conversations(frame(spark, TURNS_SCHEMA, [])).isEmpty()


def test_splits_long_conversation_into_bounded_samples_without_dropping_turns(spark):
    turn_numbers = [*range(100), *[100] * 50, None]
    turns = [(1, turn, "assistant", f"{n:03d}") for n, turn in enumerate(turn_numbers)]
    sparse_turns = [(2, 0, "user", "a"), (2, 10**15, "user", "b")]
    samples_df = chat.format_conversations(
        frame(spark, TURNS_SCHEMA, turns + sparse_turns), sample_turns=20
    )
    *parts, unsplit_sample = collect_samples(samples_df)
    assert sum((part.trained for part in parts), []) == [turn[-1] for turn in turns]
    assert (
        max(part.n_turns for part in parts) == 20
        and len({part.block for part in parts}) > 5
    )
    assert (unsplit_sample.block, unsplit_sample.part, unsplit_sample.n_turns) == (
        0,
        0,
        2,
    )
