"""Select conversations from message trees with alternative replies.

Paths are built and ranked without the message text, which is shuffled only to join it to the
selected paths.
"""

from pyspark.sql import DataFrame

from dayzero.functions.expressions import named_columns
from dayzero.operators.joins import union_by_name
from dayzero.operators.ranking import top_per_group
from dayzero.sources.workspace import fresh_path, written

# Struct join keys make the joins null-safe: null ids compare equal inside a struct.
LINK_EXPRESSIONS = {
    "node": "named_struct('conv_id', conv_id, 'message_id', message_id)",
    "above": "nvl2(parent_id, named_struct('conv_id', conv_id, 'message_id', parent_id), NULL)",
    "score": "coalesce(nanvl(double(score), 0D), 0D)",
}
BRANCH_COLUMNS = ("branch", "branch_score", "turn", "role", "text")


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on each conversation's top-ranked root-to-leaf paths.

    `messages` has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`; other columns
    are ignored. Paths are ranked by highest mean score, then greatest length, then smallest leaf
    id. The result has `conv_id`, `branch` (1-based rank), `branch_score`, `turn` (0-based), `role`
    and `text`.

    Null and NaN scores count as 0. A message whose parent is null or missing is a root. Messages in
    or descending from a cycle have no root and are dropped. Rows with the same `conv_id` and
    `message_id`, including nulls, are deduplicated by keeping the smallest.
    """
    contents = (
        messages.select(*named_columns(**LINK_EXPRESSIONS), "role", "text")
        .groupBy("node")
        .agg(*named_columns(row="min(struct(above, score, role, text))"))
        .select("node", "row.role", "row.text")
    )
    return (
        _find_best_paths(messages, branches)
        .join(contents, "node")
        .select("conv_id", *BRANCH_COLUMNS)
    )


def turn_branches(conversations: DataFrame) -> DataFrame:
    """Like `best_branches`, for linear conversations with `conv_id`, `turn`, `role` and `text`.

    Every row, including duplicates, is a message replying to the previous one. Rows are ordered by
    turn, nulls last, with ties broken deterministically by role and text. Each tree is a single
    path, so its texts reach the task that formats it in one shuffle.
    """
    sort_key = "struct(turn IS NULL, turn, role, xxhash64(text))"
    messages = conversations.select(
        "conv_id", "role", "text", *named_columns(place=sort_key)
    )
    row_number = "row_number() OVER (PARTITION BY conv_id ORDER BY place NULLS LAST)"
    replies = messages.select("conv_id", *named_columns(message_id=row_number)).select(
        "*", *named_columns(parent_id="nullif(message_id - 1, 0)", score="0D")
    )
    return (
        union_by_name(messages, _find_best_paths(replies, branches=1))
        .select(
            "*", *named_columns(message_id=f"coalesce(node.message_id, {row_number})")
        )
        .groupBy("conv_id", "message_id")
        .agg(*named_columns(**{name: f"max({name})" for name in BRANCH_COLUMNS}))
        .drop("message_id")
    )


def _find_best_paths(messages: DataFrame, branches: int) -> DataFrame:
    """Return `conv_id`, `branch`, `branch_score`, `node` and `turn` for each message on a top path."""
    edges = messages.select(*named_columns(**LINK_EXPRESSIONS)).groupBy("node")
    levels = _build_ancestor_levels(
        edges.agg(*named_columns(row="min(struct(above, score))")).select(
            "node", "row.*"
        )
    )
    parents = levels[0].select(*named_columns(node="above")).distinct()
    leaf_paths = (
        levels[-1]
        .filter("above IS NULL")
        .join(parents, "node", "left_anti")
        .select(
            "node",
            "node.conv_id",
            *named_columns(branch_score="score / length", turn="length - 1"),
        )
    )
    top_paths = top_per_group(
        leaf_paths, "conv_id", "branch_score DESC, turn DESC, node", branches
    )
    return _with_ancestors(
        top_paths.withColumnRenamed("rank_no", "branch"), levels[:-1]
    )


def _build_ancestor_levels(edges: DataFrame) -> list[DataFrame]:
    """Extend each message's path towards its root by pointer doubling, one self-join per level.

    For each `node`, level k holds the `length` and total `score` of a path of up to 2^k messages,
    and the next ancestor (`above`), if any. Every level is materialized. If a level completes no
    new paths, the remaining ones are stuck in cycles and iteration stops.
    """
    levels_dir = fresh_path(edges.sparkSession, "reply-paths")
    paths = edges.select("*", *named_columns(length="1L"))
    levels = []
    prev_incomplete_count = None
    while True:
        levels.append(written(paths, f"{levels_dir}/{len(levels)}"))
        incomplete = levels[-1].filter("above IS NOT NULL")
        incomplete_count = incomplete.count()
        if incomplete_count in (0, prev_incomplete_count):
            return levels
        prev_incomplete_count = incomplete_count
        ancestor_paths = levels[-1].select(
            *named_columns(above="node", upper="struct(above, score, length)")
        )
        extended = incomplete.join(ancestor_paths, "above", "left").select(
            "node",
            *named_columns(
                above="upper.above",
                score="score + coalesce(upper.score, 0)",
                length="length + coalesce(upper.length, 0)",
            ),
        )
        paths = extended.unionByName(levels[-1].filter("above IS NULL"))


def _with_ancestors(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Expand each leaf to one row per message on its path by binary lifting, longest jumps first."""
    path_nodes = leaves
    passthrough_columns = [
        name for name in leaves.columns if name not in ("node", "turn")
    ]
    for level, paths in reversed(list(enumerate(levels))):
        node_and_ancestor = f"array(struct(node, turn), struct(above AS node, turn - {2**level} AS turn))"
        ancestors = paths.filter("above IS NOT NULL").select("node", "above")
        expanded = path_nodes.join(ancestors, "node", "left").selectExpr(
            *passthrough_columns, f"inline({node_and_ancestor})"
        )
        path_nodes = expanded.filter("turn >= 0")
    return path_nodes
