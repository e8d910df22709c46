"""Format conversations as training text with a loss mask.

A template delimits turns with control strings. Within a role or text, each control string is
escaped by inserting a backslash after its first character, and each backslash is doubled. This
prevents a message from injecting an end-of-turn marker, and removing the added backslashes restores
the original.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm import batches
from larder.llm.template_syntax import InputRejectedError, TemplateError
from larder.llm.templates import compile_template
from larder.storage.scratch import materialize

# Far above any model's context length, so longer conversations would need to be split anyway.
MAX_SAMPLE_TURNS = 10_000
MAX_SAMPLE_CHARS = 2**23

SAMPLE_SCHEMA = """conv_id long, block long, part int, n_turns long, formatted string,
    loss_spans array<struct<start long, end long>>, refusal string"""


class ChatFormat(NamedTuple):
    """A template over `messages` (role, content), its constants, and the strings to escape."""

    template: str
    constants: Mapping[str, object]
    control_strings: Sequence[str]
    turn_pattern: str
    """A regular expression that captures the role and content of each rendered turn."""


TAGGED_CHAT_FORMAT = ChatFormat(
    template="""
        {{- bos -}}
        {%- for message in messages -%}
            {{ role_tag }}{{ message.role }}{{ text_tag }}
            {%- if message.role in trained_roles -%}
                {% generation %}{{ message.content }}{% endgeneration %}
            {%- else -%}
                {{ message.content }}
            {%- endif -%}
            {{ eos + '\\n' }}
        {%- endfor -%}
        {%- if add_generation_prompt %}{{ role_tag + 'assistant' + text_tag }}{% endif -%}
    """,
    constants={
        "bos": "<s>",
        "eos": "</s>",
        "role_tag": "<|role|>",
        "text_tag": "<|text|>",
        "trained_roles": ["assistant"],
        "add_generation_prompt": False,
    },
    control_strings=("<s>", "</s>", "<|role|>", "<|text|>", "[INST]", "[/INST]"),
    turn_pattern=r"(?s)<\|role\|>(.*?)<\|text\|>(.*?)</s>",
)


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = TAGGED_CHAT_FORMAT,
    sample_turns: int = MAX_SAMPLE_TURNS,
    sample_chars: int = MAX_SAMPLE_CHARS,
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as training samples with `SAMPLE_SCHEMA`.

    loss_spans holds the zero-based, end-exclusive code point ranges of the template's generation
    blocks. Rows are ordered by turn (nulls last), then by role and text. A null role or text is
    treated as empty, duplicate rows are separate turns, and rows with a null conv_id form a single
    conversation.

    Each conversation becomes one sample, with block and part 0, unless it exceeds `sample_turns` or
    `sample_chars`. In that case it is split at turn boundaries into samples ordered by (block,
    part). Its blocks are distributed across tasks, each holding at most one of its samples at once.

    If the template calls raise_exception, refusal holds the reason and formatted and loss_spans are
    null, so a single conversation with out-of-order roles does not fail the job.
    """
    render = compile_template(chat_format.template, ["messages"], chat_format.constants)
    escape_pattern = _build_escape_pattern(chat_format.control_strings)
    schema = batches.ddl_to_arrow_schema(SAMPLE_SCHEMA)

    def render_samples(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for sample_key, turns in _iter_samples(
            record_batches, sample_turns, sample_chars
        ):
            escaped = (
                [escape_pattern.sub(r"\g<0>\\", value) for value in turn]
                for turn in turns
            )
            messages = [{"role": role, "content": text} for role, text in escaped]
            try:
                text, spans, rejection_reason = *render({"messages": messages}), None
            except InputRejectedError as error:
                text, spans, rejection_reason = None, None, str(error)
            buffer.append((*sample_key, len(turns), text, spans, rejection_reason))
            buffer_size += len(text or "") + batches.ROW_BYTES
            if buffer_size >= batches.BATCH_BYTES:
                yield batches.to_record_batch(list(zip(*buffer)), schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield batches.to_record_batch(list(zip(*buffer)), schema)

    filled_columns = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    ]
    normalized_df = turns_df.select(
        F.col("conv_id").cast("long"), "turn", *filled_columns
    )
    return (
        _assign_blocks(normalized_df, sample_turns)
        .repartition("conv_id", "block")
        .sortWithinPartitions(
            "conv_id", "block", F.asc_nulls_last("turn"), "role", "text"
        )
        .select("conv_id", "block", "role", "text")
        .mapInArrow(render_samples, SAMPLE_SCHEMA)
    )


def unescape(text: Column) -> Column:
    """Remove the escaping added to a role or text during formatting."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(
    formatted: Column, chat_format: ChatFormat = TAGGED_CHAT_FORMAT
) -> Column:
    """Parse a formatted sample into one unescaped (role, text) struct per turn."""
    pattern = F.lit(chat_format.turn_pattern)
    roles, texts = (F.regexp_extract_all(formatted, pattern, group) for group in (1, 2))
    return F.zip_with(
        roles,
        texts,
        lambda x, y: F.struct(unescape(x).alias("role"), unescape(y).alias("text")),
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each span in the loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(formatted.substr(span.start + 1, span.end - span.start)),
    )


def _build_escape_pattern(control_strings: Sequence[str]) -> re.Pattern:
    """Build a regex matching each character that needs a backslash inserted after it."""
    if any(len(control) < 2 or "\\" in control for control in control_strings):
        raise TemplateError(
            "a control string needs two characters or more, and no backslash"
        )
    patterns = (
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in control_strings
    )
    return re.compile("|".join([r"\\", *patterns]))


def _assign_blocks(turns_df: DataFrame, sample_turns: int) -> DataFrame:
    """Bucket the turn numbers of each oversized conversation into equal-width blocks."""
    stats_df = turns_df.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.ceil(F.count("*") / sample_turns).alias("blocks"),
        F.min("turn").cast("double").alias("low"),
        F.max("turn").cast("double").alias("high"),
    )
    oversized_df = materialize(stats_df.where("blocks > 1"))
    relative_position = (F.col("turn") - F.col("low")) / (
        F.col("high") - F.col("low") + 1
    )
    block = F.coalesce(
        F.floor(relative_position * F.col("blocks")), F.col("blocks"), F.lit(0)
    )
    joined_df = turns_df.join(
        oversized_df, F.col("conv_id").eqNullSafe(F.col("long_id")), "left"
    )
    return joined_df.select(*turns_df.columns, block.alias("block"))


def _iter_samples(
    record_batches: Iterable[pa.RecordBatch], max_turns: int, max_chars: int
) -> Iterator[tuple[tuple, list[tuple[str, str]]]]:
    """Yield each sample's (conv_id, block, part) key and (role, text) turns from sorted rows."""
    current_key = None
    part = 0
    turns = []
    char_count = 0
    for batch in record_batches:
        for *block_key, role, text in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            is_full = len(turns) >= max_turns or char_count + len(text) > max_chars
            if turns and (block_key != current_key or is_full):
                yield (*current_key, part), turns
                part = part + 1 if block_key == current_key else 0
                turns = []
                char_count = 0
            current_key = block_key
            turns.append((role, text))
            char_count += len(text)
    if turns:
        yield (*current_key, part), turns
