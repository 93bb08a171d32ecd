r"""Format conversations as training text with a loss mask, and parse them back into turns.

The chat template is `<s>` followed by `<|role|>\ntext</s>\n` for each turn. Control strings in a
role or text are escaped with a backslash after their first character. Those that already have
backslashes there get one more, so escaping is reversible and leaves other text unchanged.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from dayzero.llm.reply_trees import best_branches

BOS_TOKEN = "<s>"
ROLE_START = "<|"
ROLE_END = "|>\n"
TURN_END = "</s>\n"
# The template's delimiters, plus others that instruction-tuned models commonly recognise.
CONTROL_STRINGS = ("<s>", "</s>", "<|", "|>", "[INST]", "[/INST]")
TRAINED_ROLES = ("assistant",)
BRANCH_KEY = ("conv_id", "branch")
PAGE_CHARS = 1_024


def format_chats(
    messages: DataFrame,
    num_branches: int = 1,
    trained_roles: Sequence[str] = TRAINED_ROLES,
) -> DataFrame:
    """Select the `best_branches` of each reply tree and format them with `format_branches`."""
    return format_branches(best_branches(messages, num_branches), trained_roles)


def format_branches(
    turns: DataFrame, trained_roles: Sequence[str] = TRAINED_ROLES
) -> DataFrame:
    """Format each selected branch as one conversation.

    Returns `conv_id`, `branch`, `branch_score`, the `formatted` text and `loss_spans`, which holds
    the `start` and exclusive `end` character offsets of the text of each turn in `trained_roles`.
    A null role or text is treated as empty. Trees can be any size, but each branch must fit in one
    row. Empty input produces no rows.
    """
    header = concat(lit(ROLE_START), escape(col("role")), lit(ROLE_END))
    turn_window = Window.partitionBy(*BRANCH_KEY).orderBy("turn")
    end = len(BOS_TOKEN) + F.sum(length("piece")).over(turn_window) - len(TURN_END)
    span = struct((col("end") - length("body")).alias("start"), "end")
    return (
        turns.withColumn("body", escape(col("text")))
        .withColumn("piece", concat(header, "body", lit(TURN_END)))
        .withColumn("end", end)
        .groupBy(*BRANCH_KEY, "branch_score")
        .agg(
            sort_array(collect_list(struct("turn", "piece"))).alias("turns"),
            collect_list(when(col("role").isin(*trained_roles), span)).alias("spans"),
        )
        .select(
            *BRANCH_KEY,
            "branch_score",
            concat(lit(BOS_TOKEN), array_join("turns.piece", "")).alias("formatted"),
            sort_array("spans").alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(ROLE_START) + 1)), re.escape(ROLE_END), 2)
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    turns = split(substr(formatted, lit(len(BOS_TOKEN) + 1)), re.escape(TURN_END))
    return transform(array_remove(turns, ""), parse_turn)


def extract_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each loss span, in order.

    Spark resolves a character offset by scanning from the start of the string, so the conversation
    is first split into fixed-size pages to avoid a runtime quadratic in its length.
    """

    def extract_span(span: Column, pages: Column) -> Column:
        first_page, last_page = (
            floor(pos / PAGE_CHARS).cast("int") for pos in (span.start, span.end)
        )
        page_text = array_join(
            F.slice(pages, first_page + 1, last_page - first_page + 1), ""
        )
        return unescape(
            substr(page_text, span.start % PAGE_CHARS + 1, span.end - span.start)
        )

    # Wrap the pages in a single-element array so the split is evaluated once, not once per span.
    wrapped_pages = array(
        regexp_extract_all(formatted, lit(f"(?s).{{1,{PAGE_CHARS}}}+"), 0)
    )
    return transform(
        wrapped_pages,
        lambda pages: transform(loss_spans, lambda s: extract_span(s, pages)),
    )[0]


def escape(text: Column) -> Column:
    """Escape every control string by inserting a backslash after its first character."""
    return regexp_replace(
        coalesce(text.cast("string"), lit("")), _control_prefix_pattern(""), r"$1\\"
    )


def unescape(text: Column) -> Column:
    """Remove the backslashes inserted by `escape`."""
    return regexp_replace(text, _control_prefix_pattern(r"\\"), "$1")


def _control_prefix_pattern(suffix: str) -> str:
    """Build a regex that captures the first character of a control string, escaped or not."""
    patterns = (
        rf"{re.escape(text[0])}(?=\\*{re.escape(text[1:])})" for text in CONTROL_STRINGS
    )
    return f"({'|'.join(patterns)}){suffix}"
