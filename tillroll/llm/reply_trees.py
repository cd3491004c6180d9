"""Flatten reply trees into linear conversations using only DataFrame operations.

Paths are computed by pointer jumping: each self-join doubles the distance to a message's ancestor and accumulates the
scores, so a tree of depth d takes about log2(d) iterations. The leaves are then ranked, and only the selected paths are
expanded, using the same pointers. These stages exclude message text, and every iteration is written to shared storage.

The text is then shuffled once, by tree, for formatting. Only skewed trees that are too large for one task need two
shuffles: first by message, to join with the paths, and then by path.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.chat_template import render_conversations
from tillroll.operators.frames import union_by_name
from tillroll.operators.ranking import number_rows, top_rows
from tillroll.operators.skew import skew_safe_join, with_group_totals
from tillroll.sources.folders import IterationState, materialise

_NODE_KEYS = ["tree", "node"]
_PATH_COLUMNS = ("branch", "leaf_id", "path_score")
_TURN_COLUMNS = ("tree_id", *_PATH_COLUMNS, "position", "role", "text")


def format_reply_trees(
    messages: DataFrame, max_branches: int | None = 1, links: DataFrame | None = None
) -> DataFrame:
    """Return one row per path from `select_best_paths`, with its metadata and the `render_conversations` columns."""
    turn_dfs = _build_path_turns(messages, max_branches, links)
    return union_by_name(
        render_conversations(turns, ["tree_id", "branch"], ["leaf_id", "path_score"])
        for turns in turn_dfs
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Apply `format_reply_trees` to conversations stored as one row per turn; see `turns_to_reply_trees`."""
    turn_counts = turns.groupBy(F.col("conv_id").alias("tree_id")).count()
    message_ids = F.explode(F.sequence(F.lit(1), F.col("count").cast("int")))
    links = _link_to_previous_turn(
        turn_counts.select("tree_id", message_ids.alias("message_id"))
    )
    return format_reply_trees(turns_to_reply_trees(turns), links=links)


def select_best_paths(
    messages: DataFrame, max_branches: int | None = 1, links: DataFrame | None = None
) -> DataFrame:
    """Return the messages on each tree's top `max_branches` root-to-leaf paths, or on all paths if it is None.

    `messages` has `tree_id`, `message_id`, `parent_id`, `role`, `text` and `score`; other columns are ignored. The
    result has `tree_id`, `branch` (1-based), `leaf_id`, `path_score`, `position` (0 at the root), `role` and `text`.
    Paths are ranked by mean score, with ties broken by the longer path and then the smaller leaf id.

    Null and NaN scores count as 0. A message with a null or missing parent is a root, and a null `tree_id` is treated
    as a regular tree. Messages are deduplicated by id, keeping the highest score. Messages with a null id or a cycle
    among their ancestors are dropped.

    `messages` is scanned once for the tree structure and again for the text. Pass `links`, the same rows without
    `role` and `text`, to replace the first scan.
    """
    return union_by_name(_build_path_turns(messages, max_branches, links))


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` to trees in which each turn replies to the previous one.

    Every row becomes a message. Null turns sort last, and ties are broken by role and then text.
    """
    messages = turns.select(F.col("conv_id").alias("tree_id"), "turn", "role", "text")
    role = F.coalesce("role", F.lit(""))
    text = F.col("text")
    message_id = F.row_number().over(
        Window.partitionBy("tree_id").orderBy(F.asc_nulls_last("turn"), role, text)
    )
    return _link_to_previous_turn(
        messages.select("tree_id", message_id.alias("message_id"), "role", "text")
    )


def _link_to_previous_turn(numbered_turns: DataFrame) -> DataFrame:
    return numbered_turns.withColumns(
        {"parent_id": F.nullif(F.col("message_id") - 1, F.lit(0)), "score": F.lit(0.0)}
    )


def _build_path_turns(
    messages: DataFrame, max_branches: int | None, links: DataFrame | None
) -> list[DataFrame]:
    """Return two DataFrames of turns: one for non-skewed trees, partitioned by tree, and one for skewed trees."""
    best_record = F.min(F.struct((-F.col("score")).alias("cost"), "score", "up")).alias(
        "best"
    )
    grouped_nodes = _messages_to_nodes(messages if links is None else links).groupBy(
        _NODE_KEYS
    )
    deduplicated = grouped_nodes.agg(best_record, F.count("*").alias("rows")).select(
        "tree", "node", "best.up", "best.score", "rows"
    )
    nodes = materialise(deduplicated, "reply-links")
    path_nodes = _expand_paths(nodes, max_branches).withColumn(
        "tree_id", F.col("tree.tree_id")
    )
    texts = _messages_to_nodes(messages, "tree_id", "role", "text")
    is_skewed = _is_skewed_tree(nodes)
    return [
        _attach_text_by_tree(path_nodes.where(~is_skewed), texts.where(~is_skewed)),
        _attach_text_by_message(path_nodes.where(is_skewed), texts.where(is_skewed)),
    ]


def _messages_to_nodes(messages: DataFrame, *extra_columns: str) -> DataFrame:
    # Wrap the tree id in a struct to make joins on it null-safe.
    return messages.where(F.col("message_id").isNotNull()).select(
        F.struct("tree_id").alias("tree"),
        F.col("message_id").alias("node"),
        F.col("parent_id").alias("up"),
        F.nanvl(
            F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
        ).alias("score"),
        *extra_columns,
    )


def _is_skewed_tree(nodes: DataFrame) -> Column:
    """Flag trees with more rows than the average shuffle partition. There are fewer such trees than partitions."""
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_partition = (nodes.agg(F.sum("rows")).first()[0] or 0) / num_partitions
    tree_sizes = nodes.groupBy(F.xxhash64("tree.tree_id").alias("mark")).agg(
        F.sum("rows").alias("rows")
    )
    return F.xxhash64("tree_id").isin(
        [
            row.mark
            for row in tree_sizes.where(F.col("rows") > rows_per_partition).collect()
        ]
    )


def _dedup_order() -> list[Column | str]:
    return [F.desc("score"), "up", "role", "text"]


def _attach_text_by_tree(path_nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Forward-fill each message's role and text onto its path rows. A join would partition by message, not by tree."""
    combined = union_by_name(
        df.drop("tree").repartition("tree_id") for df in (texts, path_nodes)
    )
    node_window = Window.partitionBy("tree_id", "node").orderBy(
        F.asc_nulls_first("position"), *_dedup_order()
    )
    running_window = node_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = combined.withColumns(
        {name: F.first(name).over(running_window) for name in ("role", "text")}
    )
    return filled.where(F.col("position").isNotNull()).select(*_TURN_COLUMNS)


def _attach_text_by_message(path_nodes: DataFrame, texts: DataFrame) -> DataFrame:
    return skew_safe_join(
        path_nodes,
        top_rows(texts.drop("tree_id"), _NODE_KEYS, _dedup_order(), 1),
        _NODE_KEYS,
        "inner",
    ).select(*_TURN_COLUMNS)


def _expand_paths(nodes: DataFrame, max_branches: int | None) -> DataFrame:
    """Return the `node` at each `position` of each selected path."""
    root_paths, jump_tables = _compute_root_paths(nodes)
    reply_counts = nodes.groupBy("tree", F.col("up").alias("node")).agg(
        F.count("*").alias("replies")
    )
    leaves = root_paths.join(reply_counts, _NODE_KEYS, "left").where(
        F.col("replies").isNull()
    )
    selected_leaves = _rank_leaves(
        leaves.withColumn("path_score", F.col("score") / F.col("length")), max_branches
    )
    path_ends = selected_leaves.withColumns(
        {"leaf_id": F.col("node"), "position": F.col("length") - 1}
    )
    state = IterationState(nodes.sparkSession, "path-members")
    path_nodes = state.save(
        path_ends.select("tree", *_PATH_COLUMNS, "node", "position")
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        current = F.struct("node", "position")
        ancestor = F.struct(
            F.col("up").alias("node"), (F.col("position") - 2**level).alias("position")
        )
        # Without a branch limit, any number of paths can share a message, so the join key may be skewed.
        joined = (
            skew_safe_join(path_nodes, jump_table, _NODE_KEYS)
            if max_branches is None
            else path_nodes.join(jump_table, _NODE_KEYS, "left")
        )
        expanded = joined.select(
            "tree", *_PATH_COLUMNS, F.inline(F.array(current, ancestor))
        )
        path_nodes = state.save(expanded.where(F.col("position") >= 0))
    return path_nodes


def _rank_leaves(leaves: DataFrame, max_branches: int | None) -> DataFrame:
    """Return the selected leaves with their rank as `branch`, without sorting all of a tree's leaves in one task."""
    sort_order = [F.desc("path_score"), F.desc("length"), "node"]
    if max_branches is not None:
        return top_rows(leaves, ["tree"], sort_order, max_branches).withColumnRenamed(
            "rank", "branch"
        )
    numbered = with_group_totals(
        number_rows(leaves, ["tree", *sort_order]),
        ["tree"],
        {"first": F.min("position")},
    )
    return numbered.withColumn(
        "branch", (F.col("position") - F.col("first") + 1).cast("int")
    )


def _compute_root_paths(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return every node that reaches a root, with its path `length` and `score`, and the jump table of each iteration.

    Jump table k maps each sufficiently deep node to its 2**k-th ancestor, in column `up`. A node leaves the active set
    once it reaches its root, so a few deep trees do not cause extra iterations for the others.
    """
    reached_root = F.col("up").isNull()
    paths = nodes.select(
        "tree", "node", "up", F.lit(1).cast("bigint").alias("length"), "score"
    )
    completed_paths = []
    jump_tables = []
    previous_active_count = None
    while True:
        completed_paths.append(paths.where(reached_root))
        active_paths = paths.where(~reached_root)
        active_count = active_paths.count()
        # Depths are contiguous, so if an iteration completes no path, the remaining paths can never reach a root.
        if active_count in (0, previous_active_count):
            return union_by_name(completed_paths), jump_tables
        previous_active_count = active_count
        jump_tables.append(active_paths.select("tree", "node", "up"))
        ancestor_paths = union_by_name([active_paths, *completed_paths]).toDF(
            "tree", "up", "further", "more_length", "more_score"
        )
        extended_paths = skew_safe_join(
            active_paths, ancestor_paths, ["tree", "up"]
        ).select(
            "tree",
            "node",
            F.col("further").alias("up"),
            (F.col("length") + F.zeroifnull("more_length")).alias("length"),
            (F.col("score") + F.zeroifnull("more_score")).alias("score"),
        )
        paths = materialise(extended_paths, "reply-paths")
