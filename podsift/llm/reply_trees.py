"""Select conversations from reply trees using only DataFrame operations.

A message has ``tree_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``. Ancestors are resolved by
pointer doubling, so a tree of depth d takes about log2(d) self-joins. These joins carry only ids and scores, and paths
are never materialized as lists. Texts are fetched only for the selected paths. Messages that have many replies or
appear on many paths are hot keys, and are salted to avoid join skew.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podsift.operators.joins import join_on
from podsift.runtime.limits import HOT_KEY_ROWS
from podsift.runtime.scratch import stage

MESSAGE_KEYS = ["tree_id", "message_id"]
PATH_COLUMNS = ["tree_id", "leaf_id", "path_score"]


def chain_links(messages: DataFrame) -> DataFrame:
    """Build a linear chain per tree, where the parent of each distinct ``message_id`` is the next smaller id."""
    id_window = Window.partitionBy("tree_id").orderBy("message_id")
    ids = messages.select(*MESSAGE_KEYS).distinct()
    return ids.select(
        "*",
        F.lag("message_id").over(id_window).alias("parent_id"),
        F.lit(0.0).alias("score"),
    )


def best_path_steps(links: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Return the steps of each tree's top ``per_tree`` root-to-leaf paths, or of all paths if it is ``None``.

    The output has ``PATH_COLUMNS``, ``message_id`` and ``position`` (1 at the root); role and text are not read. Paths
    are ranked by mean score, then length, then smallest leaf id. Null and NaN scores are treated as 0. A message with
    a null or missing parent is a root. Rows with a null tree or message id are excluded, as are messages in a cycle
    and their descendants. Rows with the same ids are deduplicated, keeping the first by parent and score.
    """
    levels = _build_ancestor_levels(_links(links))
    parents = levels[0].select("tree_id", F.col("above").alias("message_id")).distinct()
    leaves = (
        _union_resolved(levels)
        .join(parents, MESSAGE_KEYS, "anti")
        .selectExpr(
            *MESSAGE_KEYS,
            "message_id AS leaf_id",
            "score / depth AS path_score",
            "depth AS position",
        )
    )
    if per_tree is not None:
        # Spark also applies the rank limit before the shuffle, so a tree with many leaves does not cause skew.
        rank_window = Window.partitionBy("tree_id").orderBy(
            F.desc("path_score"), F.desc("position"), "leaf_id"
        )
        leaves = leaves.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= per_tree
        )
    return _with_ancestors(leaves, levels, per_tree).select(
        *PATH_COLUMNS, "message_id", "position"
    )


def best_paths(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Return :func:`best_path_steps` with ``role`` and ``text``, which also break ties between duplicate rows."""
    path_window = Window.partitionBy("tree_id", "leaf_id").orderBy(
        "position", "parent_id", "score", "role", "text"
    )
    return (
        _join_steps(
            best_path_steps(messages, per_tree),
            _links(messages, "role", "text"),
            "inner",
            per_tree,
        )
        .withColumn(
            "is_repeat",
            F.lag("position").over(path_window).eqNullSafe(F.col("position")),
        )
        .filter("NOT is_repeat")
        .select(*PATH_COLUMNS, "position", "message_id", "role", "text")
    )


def _links(messages: DataFrame, *extra_cols: str) -> DataFrame:
    score = F.coalesce(F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    return messages.select(
        *MESSAGE_KEYS, "parent_id", score.alias("score"), *extra_cols
    ).dropna(subset=MESSAGE_KEYS)


def _join_steps(
    steps: DataFrame, messages: DataFrame, how: str, per_tree: int | None
) -> DataFrame:
    """Join steps to messages. ``per_tree`` caps the steps per key, so hot keys arise only if it is large or unset."""
    if per_tree is not None and per_tree < HOT_KEY_ROWS.of(steps.sparkSession):
        return steps.join(messages, MESSAGE_KEYS, how)
    return join_on(stage(steps), messages, MESSAGE_KEYS, how)


def _build_ancestor_levels(messages: DataFrame) -> list[DataFrame]:
    """Build pointer-doubling levels. Level k sums ``depth`` and ``score`` over 2^k messages towards the root.

    ``above`` is the next ancestor. It is null once the root is reached, and later levels then omit the message.
    """
    deduped = messages.groupBy(*MESSAGE_KEYS).agg(
        F.min(F.struct("parent_id", "score")).alias("first")
    )
    levels = [
        stage(
            deduped.selectExpr(
                *MESSAGE_KEYS, "first.parent_id AS above", "1L AS depth", "first.score"
            )
        )
    ]
    n_previous = None
    # Each iteration resolves at least one message to its root, unless only cycles remain.
    while (n_unresolved := _filter_unresolved(levels[-1]).count()) not in (
        0,
        n_previous,
    ):
        n_previous = n_unresolved
        unresolved = _filter_unresolved(levels[-1])
        ancestors = (
            _union_resolved(levels)
            .unionByName(unresolved)
            .selectExpr(
                "tree_id", "message_id AS above", "struct(above, depth, score) AS upper"
            )
        )
        next_level = join_on(
            unresolved, ancestors, ["tree_id", "above"], "left"
        ).selectExpr(
            *MESSAGE_KEYS,
            "upper.above",
            "depth + coalesce(upper.depth, 0) AS depth",
            "score + coalesce(upper.score, 0) AS score",
        )
        levels.append(stage(next_level))
    return levels


def _filter_unresolved(level: DataFrame) -> DataFrame:
    return level.filter("above IS NOT NULL")


def _union_resolved(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, levels).filter("above IS NULL")


def _with_ancestors(
    leaves: DataFrame, levels: list[DataFrame], per_tree: int | None
) -> DataFrame:
    """Add each ancestor of a leaf once, by binary lifting. Taking long jumps first keeps the early joins small."""
    steps = leaves
    for exponent in reversed(range(len(levels) - 1)):
        current = F.struct("message_id", "position")
        ancestor = F.struct(
            F.col("above").alias("message_id"),
            (F.col("position") - 2**exponent).alias("position"),
        )
        steps = (
            _join_steps(
                steps,
                _filter_unresolved(levels[exponent]).select(*MESSAGE_KEYS, "above"),
                "left",
                per_tree,
            )
            .select(*PATH_COLUMNS, F.inline(F.array(current, ancestor)))
            .filter("position >= 1")
        )
    return steps
