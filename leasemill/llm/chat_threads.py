"""Reconstruct clean dialogue threads from quoted replies, using only built-in Spark expressions.

Email and forum replies quote their parent message with '>' prefixes, often with older quotes nested inside.
Quotes identify the parent of each reply, but would train a model to repeat its input, so they are used for
linking and then removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasemill.functions.columns import ColumnOrName, as_column, bind_once, trim_ascii
from leasemill.operators.ordering import last_before, max_before, scan_in_order
from leasemill.sources.workspace import (
    drop_materialized,
    materialize,
    materialize_with_count,
    materialize_steps,
    hint_shuffle_hash,
)

_QUOTE_PREFIX_PATTERN = r"(?:[ \t]*+>)++"
_CODE_BLOCK_PATTERN = r"^```[^\n]*+\n(?s:.*?)(?:^```|\z)"
_ATTRIBUTION_PATTERN = (
    r"[^\n]{1,200}+(?<=(?:wrote|writes|schrieb|a écrit|escribió) ?:[ \r]?)$"
)
_SINGLE_LEVEL_QUOTE_PATTERN = rf"(?md){_CODE_BLOCK_PATTERN}|^(({_QUOTE_PREFIX_PATTERN})[^\n]*+(?:\n\2(?!{_QUOTE_PREFIX_PATTERN})[^\n]*+)*+)"
_QUOTE_WITH_ATTRIBUTION_PATTERN = rf"(?md)({_CODE_BLOCK_PATTERN})|^(?:{_ATTRIBUTION_PATTERN}[\r\n]++)?(?:{_QUOTE_PREFIX_PATTERN}[^\n]*+[\r\n]*+)++"


def strip_quoted_text(text: ColumnOrName) -> Column:
    """Remove quoted lines and any 'somebody wrote:' attribution before them. Fenced code blocks are preserved."""

    def trim_if_changed(stripped: Column) -> Column:
        return F.when(
            F.octet_length(stripped) < F.octet_length(text), trim_ascii(stripped)
        ).otherwise(stripped)

    unquoted = bind_once(
        F.regexp_replace(text, _QUOTE_WITH_ATTRIBUTION_PATTERN, "$1"), trim_if_changed
    )
    return F.when(as_column(text).contains(">"), unquoted).otherwise(as_column(text))


def extract_quotes(text: ColumnOrName) -> Column:
    """Extract each run of lines with the same quote prefix as a 1-based nesting ``level`` and a ``passage``."""

    def parse_quote(lines: Column) -> Column:
        level = F.regexp_count(
            F.regexp_extract(lines, _QUOTE_PREFIX_PATTERN, 0), F.lit(">")
        )
        passage = F.regexp_replace(
            lines, rf"(?md)^{_QUOTE_PREFIX_PATTERN}(?:{_ATTRIBUTION_PATTERN})?", ""
        )
        return F.struct(level.alias("level"), passage.alias("passage"))

    return F.transform(
        F.array_remove(
            F.regexp_extract_all(text, F.lit(_SINGLE_LEVEL_QUOTE_PATTERN), 1), ""
        ),
        parse_quote,
    )


def _split_normalized_sentences(passage: ColumnOrName) -> Column:
    """Split a passage into lowercase alphanumeric sentences, both with and without line breaks as delimiters.

    This lets a quote match its source even if it was rewrapped, or trimmed to a few sentences or lines.
    """

    def split_sentences(normalized: Column) -> Column:
        by_line, across_lines = (
            F.split(F.replace(normalized, F.lit("\n"), F.lit(sep)), r"\.")
            for sep in (".", "")
        )
        return F.array_remove(F.array_union(by_line, across_lines), "")

    # Use literal replacements for most of the work, because a regex is slow when it matches often.
    text = F.regexp_replace(
        F.replace(F.lower(passage), F.lit(" ")), r"[^\p{L}\p{N}.!?\n]++", ""
    )
    for sentence_end in ("!", "?", "\n\n"):
        text = F.replace(text, F.lit(sentence_end), F.lit("."))
    return bind_once(text, split_sentences)


def _find_quoted_messages(keyed_messages: DataFrame) -> DataFrame:
    """Match each quoting ``message`` to the earlier message in its conversation that it ``quoted`` most directly."""
    unquoted = F.struct(
        F.lit(0).alias("level"), strip_quoted_text("text").alias("passage")
    )
    sentences = materialize(
        keyed_messages.select(
            "message", F.inline(F.array_append(extract_quotes("text"), unquoted))
        )
        .select(
            "message",
            "level",
            F.explode(_split_normalized_sentences("passage")).alias("sentence"),
        )
        .selectExpr(
            "message",
            "level",
            "xxhash64(message.conv_id, sentence) AS key",
            "length(sentence) AS size",
        )
    )
    searches = materialize(_build_quote_searches(sentences))
    # A message's quotes sort before its unquoted text, so they can only match earlier messages.
    queries = searches.selectExpr("search", "message", "-level AS directness")
    candidates = _score_quote_matches(searches, sentences).withColumn(
        "directness", F.lit(0)
    )
    events = materialize(
        queries.unionByName(candidates, allowMissingColumns=True)
    ).select("*", "message.*")
    return (
        scan_in_order(
            events,
            ["turn", "digest", "directness"],
            ["conv_id", "search"],
            best=max_before("match"),
        )
        .filter("directness < 0 AND best IS NOT NULL")
        .groupBy("message")
        .agg(F.expr("max(struct(directness, best)).best.message AS quoted"))
    )


def _build_quote_searches(sentences: DataFrame) -> DataFrame:
    """Build one ``search`` per suffix of the search terms (``clues``) for each ``message`` and quote ``level``.

    A term represents the quoted sentences that occur in the same set of messages. Terms are sorted rarest first, so
    a message's full overlap with the quote is covered by the search starting at the first term it contains. Quotes
    ending in the same boilerplate terms share those searches, so they are not each joined to every matching message.
    """
    source_summary = "struct(count(*) AS n, sum(CAST(xxhash64(message) AS decimal(28))) AS digest) AS holders"
    sentence_sources = materialize(
        sentences.filter("level = 0").groupBy("key").agg(F.expr(source_summary))
    )
    return (
        sentences.filter("level > 0")
        .join(sentence_sources, "key")
        .repartition("message", "level")
        .groupBy("message", "level", "holders")
        .agg(F.expr("struct(min(key) AS key, sum(size) AS size) AS clue"))
        .groupBy("message", "level")
        .agg(F.expr("sort_array(collect_list(struct(holders, clue))) AS ranked"))
        # A term found in only one message cannot add to the score of a message that contains an earlier term.
        .withColumn("shared", F.expr("filter(ranked, other -> other.holders.n > 1)"))
        .select("message", "level", "shared", F.explode("ranked").alias("start"))
        .selectExpr(
            "message",
            "level",
            "array_prepend(filter(shared, other -> other > start), start).clue AS clues",
        )
        .withColumn("search", F.xxhash64("clues"))
    )


def _score_quote_matches(searches: DataFrame, sentences: DataFrame) -> DataFrame:
    """Score each ``message`` containing the first term of a ``search``. ``match`` holds the total matched length."""
    distinct_searches = searches.selectExpr(
        "search", "clues[0].key AS key", "clues"
    ).distinct()
    search_keys = searches.selectExpr("clues[0].key AS key").distinct()
    postings = materialize(
        sentences.filter("level = 0")
        .join(search_keys, "key", "semi")
        .select("message", "key")
        .distinct()
    )
    return (
        distinct_searches.join(postings, "key")
        .select("search", "message", F.inline("clues"))
        .join(postings, ["message", "key"])
        .groupBy("search", "message")
        .agg(F.sum("size").alias("size"))
        .selectExpr("search", "message", "struct(size, message) AS match")
    )


def _assign_thread_positions(keyed_messages: DataFrame) -> DataFrame:
    """Return each ``message`` with the turn it replies to, its thread's ``head`` and its ``position`` in the thread."""
    messages = materialize(keyed_messages.select("message", "message.*").distinct())
    with_previous = scan_in_order(
        messages, ["turn", "digest"], ["conv_id"], previous=last_before("message")
    )
    quoted = materialize_steps(
        keyed_messages.sparkSession, lambda: _find_quoted_messages(keyed_messages)
    )
    parent_exprs = [
        "coalesce(quoted, previous) AS parent",
        "isnotnull(quoted) AS by_quote",
    ]
    replies = materialize(
        with_previous.join(quoted, "message", "left").selectExpr(
            "message", *parent_exprs
        )
    )
    first_replies = (
        replies.filter("parent IS NOT NULL")
        .groupBy("parent")
        .agg(F.min("message").alias("message"))
    )
    reply_links = replies.selectExpr("message", "parent.turn AS reply_to", "by_quote")
    pointers = reply_links.join(first_replies, "message", "left")
    init_exprs = [
        "coalesce(parent, message) AS head",
        "bigint(isnotnull(parent)) AS position",
        "isnull(parent) AS is_done",
    ]
    return _resolve_thread_heads(
        pointers.selectExpr("message", "reply_to", "by_quote", *init_exprs)
    )


def _resolve_thread_heads(pointers: DataFrame) -> DataFrame:
    """Resolve each message's thread head by pointer jumping, in a logarithmic number of passes."""
    updates = {
        "head": "next.head",
        "position": "position + next.position",
        "is_done": "next.is_done",
    }
    pointers, n_unresolved = materialize_with_count(pointers, "count_if(NOT is_done)")
    while n_unresolved:
        targets = pointers.selectExpr(
            "message AS head", "struct(head, position, is_done) AS next"
        )
        joined = pointers.filter("NOT is_done").join(targets, "head")
        advanced = joined.withColumns(
            {name: F.expr(value) for name, value in updates.items()}
        ).drop("next")
        next_pointers, n_unresolved = materialize_with_count(
            pointers.filter("is_done").unionByName(advanced), "count_if(NOT is_done)"
        )
        drop_materialized(pointers)
        pointers = next_pointers
    return pointers.drop("is_done")


def build_reply_threads(messages: DataFrame, max_messages: int = 64) -> DataFrame:
    """Group messages (``conv_id``, ``turn``, ``role``, ``text``) into threads where each replies to the previous one.

    A message's parent is the earlier message whose unquoted text overlaps most with its quote, at the outermost
    level that has a match. Ties go to the later message. Without a matching quote, the parent is the preceding
    turn. The first reply to a message continues its thread, and each further reply starts a new one.

    The result has one row per thread ``part`` of up to ``max_messages``: ``conv_id``, the thread's
    ``first_turn``, and ``messages`` with their ``turn``, ``role``, unquoted ``text``, parent turn (``reply_to``)
    and whether the parent was found through a quote (``by_quote``). Every message appears in exactly one row.

    Identical rows are deduplicated. Different messages with the same turn are ordered by hash, and null turns sort
    first. Null conversation ids form one conversation, a null role stays null, and null text becomes empty.
    Long texts are not truncated, empty input gives an empty result, and other columns are ignored.
    """
    message_key = (
        "struct(conv_id, turn, xxhash64(role, isnull(role), text) AS digest) AS message"
    )
    keyed_messages = messages.selectExpr(
        message_key, "role", "coalesce(text, '') AS text"
    )
    positions = materialize_steps(
        messages.sparkSession, lambda: _assign_thread_positions(keyed_messages)
    )
    message_struct = "struct(position, message.turn, role, text, reply_to, by_quote)"
    return (
        keyed_messages.withColumn("text", strip_quoted_text("text"))
        .join(hint_shuffle_hash(positions), "message")
        .groupBy("head", F.expr(f"position div {max_messages} AS part"))
        .agg(F.expr(f"sort_array(collect_set({message_struct})) AS messages"))
        .select(
            "head.conv_id",
            F.col("head.turn").alias("first_turn"),
            "part",
            F.transform(
                "messages", lambda message: message.dropFields("position")
            ).alias("messages"),
        )
    )


def render_chat(messages: ColumnOrName) -> Column:
    """Render an array of messages as ChatML. Markers inside a message are escaped to prevent turn injection."""

    def render_message(message: Column) -> Column:
        content = F.concat_ws(
            "\n", F.coalesce(message["role"], F.lit("unknown")), message["text"]
        )
        escaped = F.replace(content, F.lit("<|im_"), F.lit("<| im_"))
        return F.concat(F.lit("<|im_start|>"), escaped, F.lit("<|im_end|>\n"))

    return F.array_join(F.transform(messages, render_message), "")
