"""Format conversations as training text with a loss mask, and parse them back into turns.

A turn is serialized as ``### role``, a newline, its text, ``</turn>`` and a newline. Control
sequences in the text are escaped by replacing their first character with a numeric character
reference such as ``&#60;``, so message text cannot inject a turn and always round-trips.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm.reply_trees import TREE_KEY_EXPR, select_best_branches, turns_to_tree
from matchform.scaling.groups import transform_by_group_size

TURN_START = "### "
TURN_END = "</turn>"
LOSS_ROLE = "assistant"

# The "&#" prefix is escaped first and unescaped last. These sequences cannot overlap each other.
_TEXT_CONTROL_SEQUENCES = ("&#", TURN_START, TURN_END)
_ROLE_CONTROL_SEQUENCES = (*_TEXT_CONTROL_SEQUENCES, "\n")
_PAGE_CHARS = 1024


def format_trees(
    links: DataFrame,
    messages: DataFrame,
    branches: int | None = 1,
    loss_role: str = LOSS_ROLE,
) -> DataFrame:
    """Format each reply tree branch chosen by ``select_best_branches`` as one conversation.

    ``messages`` has ``conv_id``, ``message_id``, ``role`` and ``text``, and may be the same table
    as ``links``. Returns ``conv_id``, ``branch``, ``score``, the ``formatted`` text and its
    ``loss_mask``: the zero-based ``start`` and ``length``, in code points, of each message body
    from ``loss_role``.

    A null role or text is treated as empty. Every row of a message becomes a turn, ordered by role
    and text. Other columns are ignored, and empty ``messages`` yields no rows. The texts of a
    normal-sized tree are shuffled once, to a single task. An oversized tree is partitioned by
    message and then by branch, so trees can be any size, but each branch must fit in one row.
    """
    positions = select_best_branches(links, branches).selectExpr(
        "conv_id", "message_id", "struct(branch, score, depth) AS place"
    )
    message_texts = messages.selectExpr(
        "conv_id",
        "message_id",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    return transform_by_group_size(
        message_texts.unionByName(positions, allowMissingColumns=True),
        ["conv_id"],
        ordinary=lambda df: _format_turns(_join_turns_by_tree(df), loss_role),
        crowded=lambda df: _format_turns(_join_turns_by_message(df), loss_role),
    )


def format_conversations(turns: DataFrame, loss_role: str = LOSS_ROLE) -> DataFrame:
    """Apply ``format_trees`` to linear conversations. See ``turns_to_tree`` for the input schema."""
    return format_trees(*turns_to_tree(turns), loss_role=loss_role)


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""
    blocks = F.split(formatted, re.escape(f"{TURN_END}\n"))

    def parse_turn(block: Column) -> Column:
        parts = F.split(F.substr(block, F.lit(len(TURN_START) + 1)), "\n", 2)
        role = _unescape(parts[0], _ROLE_CONTROL_SEQUENCES)
        text = _unescape(parts[1], _TEXT_CONTROL_SEQUENCES)
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(F.array_remove(blocks, ""), parse_turn)


def extract_loss_text(formatted: Column, loss_mask: Column) -> Column:
    """Unescape the text covered by the loss mask and concatenate it without separators.

    Seeking to a code point scans all preceding text, so the text is split into pages first.
    """

    def extract_span(pages: Column, span: Column) -> Column:
        first_page = F.floor(span["start"] / _PAGE_CHARS) + 1
        num_pages = F.floor(span["length"] / _PAGE_CHARS) + 2
        page_text = F.array_join(
            F.slice(pages, first_page.cast("int"), num_pages.cast("int")), ""
        )
        return _unescape(
            F.substr(page_text, span["start"] % _PAGE_CHARS + 1, span["length"]),
            _TEXT_CONTROL_SEQUENCES,
        )

    def concat_spans(pages: Column) -> Column:
        return F.array_join(
            F.transform(loss_mask, lambda span: extract_span(pages, span)), ""
        )

    pages = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    return F.transform(F.array(pages), concat_spans)[0]


def summarize_conversations(conversations: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each formatted conversation's turns and loss text."""
    parsed = conversations.select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        extract_loss_text(F.col("formatted"), F.col("loss_mask")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "branch",
    )
    turns_expr = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({turns_expr}, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
        "branch",
    )


def _join_turns_by_tree(df: DataFrame) -> DataFrame:
    """Join each message to its branch positions, partitioned as ``_format_turns`` requires."""
    positions = F.collect_list("place").over(
        Window.partitionBy("conv_id", "message_id")
    )
    messages = (
        df.repartition("conv_id")
        .withColumn("places", positions)
        .filter("text IS NOT NULL")
    )
    return messages.select("conv_id", "role", "text", F.inline("places"))


def _join_turns_by_message(df: DataFrame) -> DataFrame:
    """Return the same turns as ``_join_turns_by_tree`` without shuffling a tree to one task."""
    positions = df.filter("place IS NOT NULL").selectExpr(
        TREE_KEY_EXPR, "message_id", "place.*"
    )
    messages = df.filter("text IS NOT NULL").selectExpr(
        TREE_KEY_EXPR, "message_id", "conv_id", "role", "text"
    )
    return positions.join(messages, ["tree", "message_id"])


def _format_turns(turns: DataFrame, loss_role: str) -> DataFrame:
    body = _escape(F.col("text"), _TEXT_CONTROL_SEQUENCES)
    header = F.concat(
        F.lit(TURN_START), _escape(F.col("role"), _ROLE_CONTROL_SEQUENCES), F.lit("\n")
    )
    footer = f"{TURN_END}\n"
    running_window = (
        Window.partitionBy("conv_id", "branch")
        .orderBy("depth", "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    turn = F.struct("end", F.concat(header, "body", F.lit(footer)).alias("written"))
    start = F.col("end") - len(footer) - F.col("length")
    span = F.struct(start.cast("int").alias("start"), "length")
    loss_span = F.when(F.col("role") == loss_role, span)
    return (
        turns.withColumn("body", body)
        .withColumn("length", F.length("body"))
        .withColumn(
            "end",
            F.sum(F.length(header) + F.col("length") + len(footer)).over(
                running_window
            ),
        )
        .groupBy("conv_id", "branch", "score")
        .agg(
            F.array_join(F.sort_array(F.collect_list(turn))["written"], "").alias(
                "formatted"
            ),
            F.sort_array(F.collect_list(loss_span)).alias("loss_mask"),
        )
    )


def _escape_sequence(sequence: str) -> Column:
    return F.lit(f"&#{ord(sequence[0])};{sequence[1:]}")


def _escape(text: Column, control_sequences: tuple[str, ...]) -> Column:
    for sequence in control_sequences:
        text = F.replace(text, F.lit(sequence), _escape_sequence(sequence))
    return text


def _unescape(text: Column, control_sequences: tuple[str, ...]) -> Column:
    for sequence in reversed(control_sequences):
        text = F.replace(text, _escape_sequence(sequence), F.lit(sequence))
    return text
