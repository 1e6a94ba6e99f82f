"""Format conversations as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are merged into one message, separated by a delimiter::

    <turn>user<says>Hello.<more>Anyone there?</turn>
    <turn>assistant<says>Yes.</turn>

In roles and texts, a ``<`` that starts a delimiter is escaped as ``&lt;``, and an ``&`` that starts
``&lt;`` or ``&amp;`` is escaped as ``&amp;``. This prevents delimiter injection, leaves all other
text unchanged, and lets ``parse_turns`` recover the input exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    lag,
    lead,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

OPEN = "<turn>"
SAYS = "<says>"
MORE = "<more>"
CLOSE = "</turn>"

_MESSAGES_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"


def format_conversations(
    turns_df: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    segment_turns: int = 256,
) -> DataFrame:
    """Format rows of (conv_id, turn, role, text) as conv_id, segment, formatted and loss_spans.

    Each segment covers ``segment_turns`` turn numbers, so very long conversations are distributed
    across tasks. Concatenating the segments in order gives the full conversation, and a message may
    span segments. ``loss_spans`` holds the zero-based start and length, in code points of
    ``formatted``, of each text whose role is in ``trained_roles``.

    Rows are ordered by turn, role and text; null turns sort first, in a null segment. Null roles
    and texts are treated as empty strings, and rows with a null conv_id form one conversation.
    Duplicate rows are kept as repeated turns, and other columns are ignored.
    """
    role, text = (coalesce(col(name), lit("")).alias(name) for name in ("role", "text"))
    segment = floor(col("turn") / segment_turns).alias("segment")
    segmented_df = turns_df.select(
        struct("conv_id", segment).alias("place"),
        struct("turn", role, text).alias("turn"),
    )
    messages_df = (
        segmented_df.groupBy("place")
        .agg(_merge_adjacent_turns(sort_array(collect_list("turn"))).alias("messages"))
        .join(_find_segment_continuations(segmented_df), "place", "left")
        .select("place", _add_delimiters(col("messages")).alias("messages"))
    )
    messages = col("messages")
    return messages_df.select(
        "place.*",
        array_join(transform(messages, _render), "").alias("formatted"),
        _loss_spans(messages, trained_roles).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a complete formatted conversation into its original (role, text) turns."""

    def parse_message(message: Column) -> Column:
        role = unescape(substring_index(message, SAYS, 1)).alias("role")
        texts = split(split(message, SAYS)[1], MORE)
        return transform(texts, lambda text: struct(role, unescape(text).alias("text")))

    messages = regexp_extract_all(formatted, lit(f"(?s){OPEN}(.*?){CLOSE}"), 1)
    return flatten(transform(messages, parse_message))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""
    texts = transform(
        loss_spans,
        lambda span: unescape(formatted.substr(span["start"] + 1, span["length"])),
    )
    return array_join(texts, "")


def escape(text: Column) -> Column:
    tag_pattern = "|".join(tag.removeprefix("<") for tag in (OPEN, SAYS, MORE, CLOSE))
    amp_escaped = regexp_replace(text, "&(?=lt;|amp;)", "&amp;")
    return regexp_replace(amp_escaped, f"<(?={tag_pattern})", "&lt;")


def unescape(text: Column) -> Column:
    return replace(replace(text, lit("&lt;"), lit("<")), lit("&amp;"), lit("&"))


def _merge_adjacent_turns(turns: Column) -> Column:
    """Escape sorted turns and merge consecutive turns with the same role into one message."""

    def append_turn(messages: Column, turn: Column) -> Column:
        role = escape(turn["role"])
        texts = array(escape(turn["text"]))
        last = try_element_at(messages, lit(-1))
        preceding = F.slice(messages, 1, size(messages) - 1)
        merged = struct(role.alias("role"), concat(last["texts"], texts).alias("texts"))
        new_message = struct(role.alias("role"), texts.alias("texts"))
        return when(last["role"] == role, concat(preceding, array(merged))).otherwise(
            concat(messages, array(new_message))
        )

    return aggregate(turns, array().cast(_MESSAGES_TYPE), append_turn)


def _find_segment_continuations(segmented_df: DataFrame) -> DataFrame:
    """Find segments sharing a message with the previous (``continues``) or next (``is_continued``)."""
    turn_role = struct("turn.turn", "turn.role")
    window = Window.partitionBy("place.conv_id").orderBy("place.segment")
    return (
        segmented_df.groupBy("place")
        .agg(
            F.min(turn_role)["role"].alias("first"),
            F.max(turn_role)["role"].alias("last"),
        )
        .select(
            "place",
            (lag("last").over(window) == col("first")).alias("continues"),
            (lead("first").over(window) == col("last")).alias("is_continued"),
        )
        .filter("continues OR is_continued")
    )


def _add_delimiters(messages: Column) -> Column:
    """Add the opening (``head``) and closing (``tail``) delimiters to each message in a segment."""

    def delimit(message: Column, index: Column) -> Column:
        opening = concat(lit(OPEN), message["role"], lit(SAYS))
        head = when((index == 0) & col("continues"), MORE).otherwise(opening)
        stays_open = (index == size(messages) - 1) & col("is_continued")
        tail = when(stays_open, "").otherwise(CLOSE + "\n")
        return message.withField("head", head).withField("tail", tail)

    return transform(messages, delimit)


def _render(message: Column) -> Column:
    return concat(message["head"], array_join(message["texts"], MORE), message["tail"])


def _loss_spans(messages: Column, trained_roles: Sequence[str]) -> Column:
    """Compute the loss spans for ``trained_roles`` by accumulating text and delimiter lengths."""

    def measure_texts(message: Column) -> Column:
        head_length = length(message["head"])
        tail_length = length(message["tail"])
        last_index = size(message["texts"]) - 1
        return transform(
            message["texts"],
            lambda text, index: struct(
                when(index == 0, head_length).otherwise(len(MORE)).alias("before"),
                length(text).alias("length"),
                when(index == last_index, tail_length).otherwise(0).alias("after"),
                unescape(message["role"]).isin(*trained_roles).alias("trained"),
            ),
        )

    def accumulate(acc: Column, text: Column) -> Column:
        start = acc["position"] + text["before"]
        span = array(struct(start.alias("start"), text["length"].alias("length")))
        spans = when(text["trained"], concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        end = start + text["length"] + text["after"]
        return struct(end.alias("position"), spans.alias("spans"))

    initial = struct(lit(0).alias("position"), array().cast(_SPANS_TYPE).alias("spans"))
    return aggregate(flatten(transform(messages, measure_texts)), initial, accumulate)[
        "spans"
    ]
