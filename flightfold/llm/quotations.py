"""Reconstruct conversations from messages that quote each other, such as emails and forum posts.

Lines are grouped by ``>`` quote level and split into passages, which are normalised to ignore
line wrapping, case and punctuation. Each quoted passage is joined on its hash to the latest
earlier message that contains it unquoted. A weighted vote over these matches selects each
message's parent, and the parent links define the conversations. Only built-in Spark operations are
used, and neither a frequent passage nor a large conversation is collected in a single task.
Messages are parsed once, before any shuffle, so quotes are shuffled only as hashes and threads are
built from ids alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from flightfold.functions.sql import aliased_columns, union_all
from flightfold.llm.expressions import let
from flightfold.operators.joins import splittable_join
from flightfold.operators.ordered import Ordered, preceding
from flightfold.storage.scratch import materialize, save_to_scratch

_QUOTE_PREFIX = r"(?:[ \t]*+>)++"
_ATTRIBUTION = rf"(?md)^.*\b(?:wrote|writes|said):[ \t]*+\n(?=\s*+{_QUOTE_PREFIX})"
_QUOTED_LINE = rf"(?md)^{_QUOTE_PREFIX}.*+\n?"
# As in Markdown, a backslash before the first quote marker means the line is not a quote.
_LOOKS_QUOTED = r"(?md)^([ \t]*+)(\\*+>)"
_ESCAPED = r"(?md)^([ \t]*+)\\(\\*+>)"
_PASSAGE_END = r"[.!?]\s|[。！？]|\n[ \t]*+\n"


def _strip_attributions(text: Column) -> Column:
    """Normalise line endings and remove the "… wrote:" lines that introduce quotes."""
    normalised = regexp_replace(coalesce(text, lit("")), r"\r\n?", "\n")
    return when(
        normalised.contains(":"), regexp_replace(normalised, _ATTRIBUTION, "")
    ).otherwise(normalised)


def escape_quote_markers(text: Column) -> Column:
    """Escape leading ``>`` markers so that no line of the text is parsed as a quote."""
    normalised = regexp_replace(text, r"\r\n?", "\n")
    escaped = regexp_replace(normalised, _LOOKS_QUOTED, r"$1\\$2")
    return when(text.contains(">"), escaped).otherwise(text)


def strip_quotes(text: Column) -> Column:
    """Remove quotes, their attribution lines, and leading and trailing blank lines.

    Escaped markers are unescaped and indentation is preserved. Null becomes an empty string.
    """

    def unescape_markers(body: Column) -> Column:
        unescaped = regexp_replace(body, _ESCAPED, "$1$2")
        return when(body.contains("\\>"), unescaped).otherwise(body)

    def trim_blank_lines(body: Column) -> Column:
        trimmed = rtrim(body, lit(" \t\n"))
        trailing_spaces = substring_index(substr(body, length(trimmed) + 1), "\n", 1)
        return regexp_replace(concat(trimmed, trailing_spaces), r"\A[ \t\n]*\n", "")

    unquoted = regexp_replace(_strip_attributions(text), _QUOTED_LINE, "")
    return let(let(unquoted, unescape_markers), trim_blank_lines)


def extract_quote_blocks(text: Column) -> Column:
    """Return ``(level, text)`` for each block of consecutive lines at the same quote level."""

    def get_quote_level(line: Column) -> Column:
        return regexp_count(regexp_extract(line, f"^{_QUOTE_PREFIX}", 0), lit(">"))

    def split_blocks(lines: Column, levels: Column) -> Column:
        def build_block(start: Column, end: Column) -> Column:
            content = array_join(F.slice(lines, start + 1, end - start), "\n")
            stripped = regexp_replace(content, f"(?md)^{_QUOTE_PREFIX}", "")
            return struct(get(levels, start).alias("level"), stripped.alias("text"))

        level_changes = F.filter(
            sequence(lit(0), size(lines)),
            lambda i: ~get(levels, i).eqNullSafe(get(levels, i - 1)),
        )
        return let(
            level_changes,
            lambda bounds: zip_with(
                F.slice(bounds, 1, size(bounds) - 1),
                F.slice(bounds, 2, size(bounds)),
                build_block,
            ),
        )

    return let(
        split(_strip_attributions(text), "\n"),
        lambda lines: let(
            transform(lines, get_quote_level),
            lambda levels: split_blocks(lines, levels),
        ),
    )


def _hash_passages(channel: Column, text: Column) -> Column:
    """Return ``(passage, level, weight)`` for each sentence.

    ``passage`` is a channel-scoped hash of the normalised sentence and ``weight`` its byte length.
    """

    def normalise_sentence(sentence: Column) -> Column:
        # Most removed characters are spaces, which a literal replace drops faster than the regex.
        return regexp_replace(replace(sentence, lit(" ")), r"[\s\p{Z}\p{P}]+", "")

    def hash_block(block: Column) -> Column:
        def hash_sentence(sentence: Column) -> Column:
            return struct(
                xxhash64(channel, sentence).alias("passage"),
                block.level.alias("level"),
                octet_length(sentence).alias("weight"),
            )

        sentences = transform(
            split(lower(block.text), _PASSAGE_END), normalise_sentence
        )
        # Treat a punctuation-only block as a single passage, keeping its punctuation.
        fallback = array_remove(
            array(regexp_replace(block.text, r"[\s\p{Z}]+", "")), ""
        )
        non_empty = array_remove(sentences, "")
        passages = let(
            non_empty, lambda items: when(size(items) > 0, items).otherwise(fallback)
        )
        return transform(passages, hash_sentence)

    return flatten(transform(extract_quote_blocks(text), hash_block))


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Extract each message's unquoted ``text`` and all its ``passages``, deduplicating by id."""
    message = struct(
        "sent_at",
        "channel",
        "role",
        strip_quotes(col("text")).alias("text"),
        _hash_passages(col("channel"), col("text")).alias("passages"),
    )
    return (
        messages.filter("message_id IS NOT NULL")
        .select("message_id", message.alias("message"))
        .groupBy("message_id")
        .agg(*aliased_columns(first="min(message)"))
        .select("message_id", "first.*")
    )


def _find_parent_messages(messages: DataFrame) -> DataFrame:
    """Return ``(message_id, reply_to)`` for messages that quote an earlier message.

    The as-of join is a time-ordered merge, so frequent passages cause no row explosion. A message's
    quotes sort before its unquoted passages, so it never matches itself.
    """
    passages = messages.selectExpr(
        "struct(sent_at, message_id) AS message", "inline(passages)"
    )
    passages = passages.withColumn("is_own", col("level") == 0)
    with_source = Ordered.of(passages, ["passage"], ["message", "is_own"]).add(
        source=preceding("nearest", "IF(is_own, message, NULL)")
    )
    return (
        with_source.rows.filter("NOT is_own AND source IS NOT NULL")
        .select("message.message_id", "level", "source", "weight")
        # A message's votes span partitions, so partial aggregation gains little. Shuffle once for
        # both aggregations.
        .repartition("message_id")
        .groupBy("message_id", "level", "source")
        .agg(*aliased_columns(weight="sum(weight)"))
        .groupBy("message_id")
        .agg(
            *aliased_columns(
                reply_to="max(struct(-level AS nearness, weight, source)).source.message_id"
            )
        )
    )


def _with_roots(parents: DataFrame) -> DataFrame:
    """Add each reply's ``root`` and ``depth`` by pointer jumping (path doubling)."""
    state = save_to_scratch(
        parents.selectExpr("*", "reply_to AS root", "1L AS depth", "true AS climbing"),
        climbing="count(1)",
    )
    while state.totals["climbing"]:
        ancestors = state.rows.selectExpr(
            "message_id AS root", "struct(root, depth, climbing) AS up"
        )
        updated = splittable_join(
            state.rows.filter("climbing"), ancestors, ["root"], "left"
        ).selectExpr(
            "message_id",
            "reply_to",
            "coalesce(up.root, root) AS root",
            "depth + coalesce(up.depth, 0) AS depth",
            "coalesce(up.climbing, false) AS climbing",
        )
        resolved = state.rows.filter("NOT climbing")
        state = save_to_scratch(
            union_all([resolved, updated]), climbing="count_if(climbing)"
        )
    return state.rows.drop("climbing")


def link_conversations(messages: DataFrame) -> DataFrame:
    """Return ``(conversation_id, position, message_id, reply_to, depth, role, text)`` per message.

    Expects ``(message_id, channel, sent_at, role, text)``. Quotes are matched within a channel,
    with null treated as its own channel. The parent is the source of the shallowest matched quote;
    ties go to the most quoted source, then the latest. A message without a parent starts a
    conversation, and its id becomes the conversation id. Positions are zero-based and ordered by
    depth, then time, so every reply follows its parent. Quotes are stripped from the returned text,
    and null text becomes an empty string.

    Null timestamps sort first, and ties are broken by id. Duplicate ids keep the earliest row. Rows
    with a null id are dropped, as they cannot be referenced. Long messages are not truncated, extra
    columns are ignored, and empty input gives an empty result.
    """
    parsed = materialize(_parse_messages(messages))
    threaded = parsed.join(
        _with_roots(_find_parent_messages(parsed)), "message_id", "left"
    ).select(
        *aliased_columns(
            conversation_id="coalesce(root, message_id)", depth="coalesce(depth, 0)"
        ),
        "sent_at",
        "message_id",
        "reply_to",
    )
    ordered = Ordered.of(
        threaded, ["conversation_id"], ["depth", "sent_at", "message_id"]
    )
    with_position = ordered.add(position=preceding("sum", "1")).rows
    return with_position.join(parsed, "message_id").select(
        "conversation_id", "position", "message_id", "reply_to", "depth", "role", "text"
    )


def format_chat_turn(role: Column, text: Column) -> Column:
    """Format a message as ChatML, escaping embedded markers. A null role defaults to ``user``."""
    content = concat_ws("\n", coalesce(role, lit("user")), text)
    escaped = replace(content, lit("<|im_"), lit("< |im_"))
    return concat(lit("<|im_start|>"), escaped, lit("<|im_end|>\n"))


def format_conversations(
    linked_messages: DataFrame, turns_per_part: int = 64
) -> DataFrame:
    """Render ChatML as ``(conversation_id, part, chat)`` rows, splitting long conversations."""
    turn = struct("position", format_chat_turn(col("role"), col("text")).alias("chat"))
    return linked_messages.groupBy(
        "conversation_id", *aliased_columns(part=f"position DIV {turns_per_part}")
    ).agg(array_join(sort_array(collect_list(turn)).chat, "").alias("chat"))
