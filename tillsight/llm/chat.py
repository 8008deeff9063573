"""Format conversations as training text with a loss mask, using only Spark expressions.

A conversation's turns are collected and sorted, consecutive turns with the same role are merged
into one message, and the messages are concatenated::

    <|start|>user<|message|>Hello<|next|>Anyone there?<|end|><|start|>assistant<|message|>Yes<|end|>

The format is lossless: ``parse_turns`` recovers every turn from the text alone.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    flatten,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    overlay,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from tillsight.llm.frames import replicate_rows, materialize_for_join, text_or_empty
from tillsight.operators.cumulative import with_running_weight
from tillsight.storage.scratch import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the roles whose text is included in the training loss.

    ``reserved`` lists additional strings that a tokenizer would treat as control tokens. Control
    strings inside a text or role are escaped by inserting a backslash after their first character.
    Already escaped ones get another backslash, so escaping is reversible. Other text is unchanged.
    """

    start: str = "<|start|>"
    message: str = "<|message|>"
    next_turn: str = "<|next|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            is_prefix = sum(other.startswith(control) for other in self.controls) > 1
            if (
                len(control) < 2
                or "\\" in control
                or first_chars & set(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"The control string {control!r} cannot be escaped unambiguously"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.message, self.next_turn, self.end, *self.reserved

    @property
    def _opener(self) -> str:
        """Regex matching the first character of an escaped or unescaped control string.

        The pattern starts with a single character class so that ordinary text is skipped quickly.
        """
        parts = [
            (re.escape(control[0]), re.escape(control[1:])) for control in self.controls
        ]
        first_chars = "".join(sorted({first for first, _ in parts}))
        lookarounds = "|".join(rf"(?<={first})(?=\\*+{rest})" for first, rest in parts)
        return f"[{first_chars}](?:{lookarounds})"

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._opener, r"$0\\")

    def header(self, role: Column) -> Column:
        return concat(lit(self.start), self.escape(role), lit(self.message))

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"({self._opener})\\", "$1")


STANDARD_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = STANDARD_TEMPLATE,
    segment_turns: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    Returns ``conv_id``, ``segment``, ``n_messages``, ``text``, ``loss_spans`` and ``open_role``.
    Loss spans are code point ranges in ``text`` (zero-based, end exclusive) that cover exactly the
    text of the trained roles.

    Each conversation produces one row with a null ``segment``, unless it exceeds ``segment_turns``
    rows. In that case it is never collected in a single task: it is split into ordered segments of
    at most that many turns, regardless of turn numbering, which concatenate to exactly the unsplit
    text. A message that crosses a segment boundary is counted in the segment where it starts, and
    its role becomes the next segment's ``open_role``, which is otherwise null.

    Null texts and roles are treated as empty strings. Null turn numbers sort last, and ties are
    broken by role and text. Duplicate rows are kept as separate turns, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored. Empty input produces empty output.
    """
    turn_struct = struct(
        col("turn").isNull().alias("unnumbered"),
        col("turn"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    roles = col("turns.role")
    continues_previous = col("role_before").eqNullSafe(element_at(roles, 1))
    continues_in_next = col("role_after").eqNullSafe(element_at(roles, -1))
    return (
        _with_segment(turns.select("conv_id", turn_struct.alias("said")), segment_turns)
        .groupBy("conv_id", "segment")
        .agg(
            sort_array(collect_list("said")).alias("turns"),
            *(
                F.max(role_col).alias(role_col)
                for role_col in ("role_before", "role_after")
            ),
        )
        .withColumn("messages", _merge_same_role(col("turns")))
        .withColumn(
            "pieces",
            _render(col("messages"), template, continues_previous, continues_in_next),
        )
        .select(
            "conv_id",
            "segment",
            (size("messages") - continues_previous.cast("int")).alias("n_messages"),
            array_join(transform("pieces", _piece_text), "").alias("text"),
            _loss_spans(col("pieces")).alias("loss_spans"),
            when(continues_previous, col("role_before")).alias("open_role"),
        )
    )


def parse_turns(
    text: Column,
    template: ChatTemplate = STANDARD_TEMPLATE,
    open_role: Column | None = None,
) -> Column:
    """Parse formatted text into its original turns, as an array of ``role`` and ``text`` structs.

    Pass ``open_role`` when parsing a single segment, since it may start mid-message.
    """
    if open_role is not None:
        text_with_header = overlay(
            text, template.header(open_role), 1, len(template.next_turn)
        )
        text = coalesce(text_with_header, text)

    def parse_message(parts: Column) -> Column:
        role = template.unescape(replace(parts[0], lit(template.start))).alias("role")
        return transform(
            split(parts[1], re.escape(template.next_turn)),
            lambda body: struct(role, template.unescape(body).alias("text")),
        )

    messages = array_remove(split(text, re.escape(template.end)), "")
    message_parts = transform(
        messages, lambda message: split(message, re.escape(template.message))
    )
    return flatten(transform(message_parts, parse_message))


def extract_loss_text(
    text: Column, loss_spans: Column, template: ChatTemplate = STANDARD_TEMPLATE
) -> Column:
    """Return the text in the loss spans, unescaped and concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            text.substr(span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(loss_spans, extract_span), "")


def conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = STANDARD_TEMPLATE
) -> DataFrame:
    """Parse formatted text and compute per-conversation sizes and digests for auditing.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the text in the loss spans. Single-row conversations are hashed before the shuffle.
    SHA-256 has no partial aggregation, so the segments of a long conversation are collected first.
    """
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    turns = parse_turns(col("text"), template, col("open_role"))
    parsed_df = formatted_df.withColumn("turns", turns).withColumns(
        {
            "listing": array_join(lines, ""),
            "loss": extract_loss_text(col("text"), col("loss_spans"), template),
        }
    )
    return parsed_df.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        _digest("listing").alias("turns_sha256"),
        F.sum(length("loss")).alias("loss_chars"),
        _digest("loss").alias("loss_sha256"),
        F.sum(length("text")).alias("formatted_chars"),
        F.sum("n_messages").alias("n_messages"),
    )


def _digest(text_col: str) -> Column:
    """Build an aggregate expression for the SHA-256 of a segmented or unsegmented text."""
    is_unsegmented = col("segment").isNull()
    segments = sort_array(
        collect_list(when(~is_unsegmented, struct("segment", text_col)))
    )
    return coalesce(
        F.max(when(is_unsegmented, sha2(text_col, 256))),
        sha2(array_join(segments[text_col], ""), 256),
    )


def _with_segment(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Split long conversations into segments by turn position.

    A turn at a segment boundary also emits a row with a null ``said`` into the adjacent segment.
    That row carries the turn's role as the segment's ``role_before`` or ``role_after``.
    """
    sizes_df = turns.groupBy(col("conv_id").alias("long_id")).agg(
        count("*").alias("rows")
    )
    oversized_df = materialize_for_join(sizes_df.filter(col("rows") > segment_turns))
    joined_df = turns.join(
        oversized_df, col("conv_id").eqNullSafe(col("long_id")), "left"
    )
    position = col("position")
    shift = col("shift")
    column_types = {"segment": "long", "role_before": "string", "role_after": "string"}
    null_columns = {name: lit(None).cast(dtype) for name, dtype in column_types.items()}
    if oversized_df.isEmpty():
        return turns.withColumns(null_columns)
    segment = floor((position + shift) / segment_turns)
    crosses_boundary = segment != floor(position / segment_turns)
    segmented_df = (
        _with_position(joined_df.filter(isnotnull("rows")))
        .withColumn("shift", explode(lit([-1, 0, 1])))
        .filter(
            ((shift == 0) | crosses_boundary)
            & (position + shift).between(0, col("total_weight") - 1)
        )
        .select(
            "conv_id",
            when(shift == 0, col("said")).alias("said"),
            segment.alias("segment"),
            when(shift == 1, col("said.role")).alias("role_before"),
            when(shift == -1, col("said.role")).alias("role_after"),
        )
    )
    return (
        joined_df.filter(isnull("rows"))
        .select(*turns.columns)
        .withColumns(null_columns)
        .union(segmented_df)
    )


def _with_position(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns from 0, using range partitioning to distribute the sort."""
    counts_df = (
        turns.groupBy("conv_id", "said").count().repartitionByRange("conv_id", "said")
    )
    # Wrap the id in a struct to make the join key null-safe.
    partitioned_df = materialize(
        counts_df.withColumns(
            {"owner": struct("conv_id"), "range": spark_partition_id()}
        )
    )
    cumulative_df = with_running_weight(
        partitioned_df, ["owner"], col("range"), ["said"], "count"
    )
    return replicate_rows(cumulative_df).withColumn(
        "position", col("weight_before") + col("copy")
    )


def _merge_same_role(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into ``role`` and ``texts`` messages."""

    def merge_turn(messages: Column, turn: Column) -> Column:
        def append_message(preceding: Column, texts: Column) -> Column:
            message = struct(turn["role"].alias("role"), texts.alias("texts"))
            return concat(preceding, array(message))

        last = try_element_at(messages, lit(-1))
        new_texts = array(turn["text"])
        merged = append_message(
            F.slice(messages, 1, size(messages) - 1), concat(last["texts"], new_texts)
        )
        return when(last["role"] == turn["role"], merged).otherwise(
            append_message(messages, new_texts)
        )

    return aggregate(
        turns,
        array().cast("array<struct<role:string,texts:array<string>>>"),
        merge_turn,
    )


def _render(
    messages: Column,
    template: ChatTemplate,
    continues_previous: Column,
    continues_in_next: Column,
) -> Column:
    """Render each turn as a struct of its escaped ``body``, delimiters and ``trained`` flag.

    ``continues_previous`` omits the first message's header, and ``continues_in_next`` omits the
    last message's end marker.
    """

    def render_message(message: Column, message_index: Column) -> Column:
        role, texts = message["role"], message["texts"]
        header = when(continues_previous & (message_index == 0), template.next_turn)
        header = header.otherwise(template.header(role))
        end = when(
            continues_in_next & (message_index == size(messages) - 1), ""
        ).otherwise(template.end)
        return transform(
            texts,
            lambda text, index: struct(
                when(index == 0, header).otherwise(template.next_turn).alias("before"),
                template.escape(text).alias("body"),
                when(index == size(texts) - 1, end).otherwise("").alias("after"),
                role.isin(*template.trained_roles).alias("trained"),
            ),
        )

    return flatten(transform(messages, render_message))


def _piece_text(piece: Column) -> Column:
    return concat(piece["before"], piece["body"], piece["after"])


def _loss_spans(pieces: Column) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def update_state(acc: Column, piece: Column) -> Column:
        start = acc["position"] + length(piece["before"])
        end = start + length(piece["body"])
        extended_spans = concat(
            acc["spans"], array(struct(start.alias("start"), end.alias("end")))
        )
        spans = when(piece["trained"], extended_spans).otherwise(acc["spans"])
        return make_state(end + length(piece["after"]), spans)

    initial_state = make_state(lit(0), array().cast("array<struct<start:int,end:int>>"))
    return aggregate(pieces, initial_state, update_state)["spans"]
