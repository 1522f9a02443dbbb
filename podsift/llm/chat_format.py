r"""Reversible chat template formatting with a loss mask, using only built-in Spark functions.

A turn is formatted as ``<|im_start|>role\ntext<|im_end|>\n``. Text is escaped by inserting a backslash between any
``<`` and ``|`` separated by zero or more backslashes. Escaped text cannot contain a special token, and removing one
backslash restores the original. Roles are percent-encoded, which leaves ordinary role names unchanged.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podsift.llm.reply_trees import (
    MESSAGE_KEYS,
    PATH_COLUMNS,
    best_paths,
    best_path_steps,
    chain_links,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
END_POSITION = 2**63 - 1


def escape(text: Column) -> Column:
    """Escape the text so that it contains no ``<|``."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_conversations(
    turns: DataFrame, keys: Sequence[str], trained_role: str = "assistant"
) -> DataFrame:
    """Concatenate the turns of each conversation, grouped by ``keys`` and ordered by ``position``.

    Returns the keys, ``formatted`` and ``loss_spans``, which holds the 0-based ``start`` and the ``length``, in UTF-8
    bytes, of each text from ``trained_role``. Null roles and texts are treated as empty. Ties on position are broken by
    role and text. Each conversation becomes a single string, so it must fit in one row.
    """
    header = F.concat(
        F.lit(TURN_START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n")
    )
    body = escape(F.coalesce("text", F.lit("")))
    parts_df = turns.select(
        *keys, "position", "role", "text", header.alias("header"), body.alias("body")
    )
    turn_window = Window.partitionBy(*keys).orderBy(
        "position", F.coalesce("role", F.lit("")), "text"
    )
    preceding_turns = turn_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.zeroifnull(
        F.sum(F.octet_length("header") + F.octet_length("body") + len(TURN_END)).over(
            preceding_turns
        )
    )
    span = F.struct(
        (F.col("offset") + F.octet_length("header")).alias("start"),
        F.octet_length("body").alias("length"),
    )
    turn = F.struct("offset", F.concat("header", "body", F.lit(TURN_END)).alias("turn"))
    return (
        parts_df.withColumn("offset", offset)
        .groupBy(*keys)
        .agg(
            F.array_join(F.sort_array(F.collect_list(turn))["turn"], "").alias(
                "formatted"
            ),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == trained_role, span))
            ).alias("loss_spans"),
        )
    )


def format_trees(messages: DataFrame, paths_per_tree: int | None = 1) -> DataFrame:
    """Format each reply tree path selected by :func:`best_paths` as a conversation."""
    return format_conversations(best_paths(messages, paths_per_tree), PATH_COLUMNS)


def format_turns(turns: DataFrame) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``conv_id``, ``formatted`` and ``loss_spans``.

    Each turn is treated as a reply to the previous one. All rows with a non-null ``conv_id`` are included, even
    duplicates. Rows with a null ``turn`` sort last, and ties are broken by role and text.
    """
    message_id = F.coalesce("turn", F.lit(END_POSITION)).alias("message_id")
    messages = turns.select(
        F.col("conv_id").alias("tree_id"), message_id, "role", "text"
    ).dropna(subset="tree_id")
    steps = best_path_steps(chain_links(messages)).select(
        *MESSAGE_KEYS, F.col("position").alias("step")
    )
    # Use a union and a window to shuffle the texts once. A join would shuffle them by message and then by conversation.
    positioned_df = (
        messages.unionByName(steps, allowMissingColumns=True)
        .repartition("tree_id")
        .withColumn("position", F.max("step").over(Window.partitionBy(*MESSAGE_KEYS)))
        .filter("step IS NULL")
    )
    return format_conversations(positioned_df, ["tree_id"]).withColumnRenamed(
        "tree_id", "conv_id"
    )


def parse_turns(formatted: Column | str = "formatted") -> Column:
    """Parse a formatted conversation into an array with the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        return F.struct(
            role.alias("role"),
            unescape(F.substr(turn, F.length(header) + 2)).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_span_texts(
    formatted: Column | str = "formatted", loss_spans: Column | str = "loss_spans"
) -> Column:
    """Extract the unescaped text of each span in the loss mask."""

    def slice_spans(encoded: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: F.substr(encoded, span["start"] + 1, span["length"]).cast(
                "string"
            ),
        )

    # Wrap the conversation in a single-element array so that it is encoded once rather than once per span.
    return F.transform(
        F.transform(F.array(F.encode(formatted, "UTF-8")), slice_spans)[0], unescape
    )
