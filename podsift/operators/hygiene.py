"""Deduplication of the train split and detection of leakage into the holdout splits.

Rows are compared by value using null-safe equality. The train split is first deduplicated with a map-side aggregate,
so even a heavily duplicated record is shuffled only once per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from podsift.functions.sql import aggregate, with_columns, select_columns, quote
from podsift.layout import IS_HOLDOUT, IS_TRAIN, SPLIT, Layout
from podsift.operators.joins import Lookup, join_on
from podsift.runtime.scratch import stage
from podsift.runtime.session import map_concurrently, run_concurrently


def deduplicate_rows(
    rows: DataFrame, layout: Layout, keys: Sequence[str] = (SPLIT,)
) -> DataFrame:
    """Deduplicate each group on features and label, keeping the lowest row id and adding ``n_copies``."""
    aggregations = {
        layout.row_id: f"min({quote(layout.row_id)})",
        "n_copies": "count(*)",
    }
    return aggregate(rows, [*keys, *layout.features, layout.label], aggregations)


def count_duplicates(
    rows: DataFrame, layout: Layout, keys: Sequence[str] = (SPLIT,)
) -> DataFrame:
    """Return duplicate counts and the size of the largest set of duplicates for each group."""
    aggregations = {
        "n_rows": "sum(n_copies)",
        "n_distinct": "count(*)",
        "n_duplicates": "sum(n_copies - 1)",
        "n_repeated_groups": "count_if(n_copies > 1)",
        "largest_group": "max(n_copies)",
    }
    return aggregate(deduplicate_rows(rows, layout, keys), keys, aggregations)


def find_leakage(rows: DataFrame, layout: Layout) -> DataFrame:
    """Return the holdout rows whose features occur in train, with ``first_train_id`` and ``n_train_matches``."""
    holdout, matches = run_concurrently(
        rows.sparkSession,
        lambda: stage(rows.filter(IS_HOLDOUT)),
        lambda: _build_match_lookup(
            rows.filter(IS_TRAIN), layout.features, layout.row_id
        ),
    )
    return _with_matches(holdout, matches).filter("first_train_id IS NOT NULL")


def remove_leakage(
    staged_holdout: DataFrame, staged_train: DataFrame, layout: Layout
) -> DataFrame:
    """Drop holdout rows whose features occur in train, regardless of label. The holdout is not deduplicated."""
    return join_on(
        staged_holdout,
        select_columns(staged_train, *layout.features),
        layout.features,
        "left_anti",
    )


def curate_splits(rows: DataFrame, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """Return the staged, deduplicated train split and the leakage-free holdout, with id, split, features and label."""
    columns = [layout.row_id, SPLIT, *layout.features, layout.label]
    splits = [deduplicate_rows(rows.filter(IS_TRAIN), layout), rows.filter(IS_HOLDOUT)]
    train, holdout = map_concurrently(
        rows.sparkSession, lambda df: stage(select_columns(df, *columns)), splits
    )
    return train, remove_leakage(holdout, train, layout)


def curate(rows: DataFrame, layout: Layout) -> DataFrame:
    """Return the union of the train and holdout rows from :func:`curate_splits`."""
    train, holdout = curate_splits(rows, layout)
    return train.unionByName(holdout)


def flag_duplicates_and_leakage(
    rows: DataFrame, layout: Layout, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a ``verdict`` of kept, duplicate or leaked without dropping rows. Rows are compared only within a group.

    ``first_train_id`` identifies the train row that a duplicate or leaked row matches.
    """
    rows, match_keys = stage(rows), [*keys, *layout.features]
    train = rows.filter(IS_TRAIN)
    flagged_train, flagged_holdout = run_concurrently(
        rows.sparkSession,
        lambda: _with_matches(
            train,
            _build_match_lookup(
                train, [*match_keys, layout.label], layout.row_id, at_least=2
            ),
        ),
        lambda: _with_matches(
            rows.filter(IS_HOLDOUT),
            _build_match_lookup(train, match_keys, layout.row_id),
        ),
    )
    flagged_train = with_columns(
        flagged_train,
        {"first_train_id": f"nullif(first_train_id, {quote(layout.row_id)})"},
    )
    verdict_expr = f"CASE WHEN first_train_id IS NULL THEN 'kept' WHEN {IS_TRAIN} THEN 'duplicate' ELSE 'leaked' END"
    return with_columns(
        flagged_train.unionByName(flagged_holdout), {"verdict": verdict_expr}
    ).drop("n_train_matches")


def _build_match_lookup(
    train: DataFrame, match_keys: Sequence[str], row_id: str, at_least: int = 1
) -> Lookup:
    matches = aggregate(
        train,
        match_keys,
        {"first_train_id": f"min({quote(row_id)})", "n_train_matches": "count(*)"},
    )
    return Lookup(matches.filter(f"n_train_matches >= {at_least}"), match_keys)


def _with_matches(staged_df: DataFrame, matches: Lookup) -> DataFrame:
    return matches.attach(staged_df, "_match").select("*", "_match.*").drop("_match")
