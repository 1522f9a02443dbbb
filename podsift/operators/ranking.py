"""Row numbering within groups of any size.

A window over an entire group sorts that group in a single task. To avoid this, these operators split each group into
ordered buckets, number the rows within each bucket, and offset the result by the row count of all preceding buckets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podsift.functions.draws import uniform
from podsift.functions.sql import aggregate, with_columns, quote, quote_all
from podsift.operators.joins import attach
from podsift.runtime.scratch import pin


def add_sorted_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a ``position`` column with each row's 0-based index within its group, sorted by ``order_by``."""
    bucketed_df = df.repartitionByRange(*map(quote, [*keys, *order_by])).withColumn(
        "_bucket", F.spark_partition_id()
    )
    return _add_positions(pin(bucketed_df), keys, order_by)


def add_random_positions(
    df: DataFrame, keys: Sequence[str], row_id: str, seed: int
) -> DataFrame:
    """Add a 0-based ``position`` column from an independent, uniformly random permutation of each group."""
    with_sizes_df = attach(
        df, aggregate(df, keys, {"n_rows": "count(*)"}), keys, "_group"
    )
    randomized_df = with_columns(
        with_sizes_df, {"_draw": uniform(seed, *map(quote, [*keys, row_id]))}
    )
    bucketed_df = with_columns(
        randomized_df, {"_bucket": "floor(_draw * sqrt(_group.n_rows))"}
    ).drop("_group")
    return _add_positions(bucketed_df, keys, ["_draw", row_id]).drop("_draw")


def assign_batches(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    batch_size: int,
    seed: int,
    shuffle: bool = True,
) -> DataFrame:
    """Batch each group in random or row ID order, adding ``batch_no`` and ``slot_no``. The last batch may be partial."""
    indexed_df = (
        add_random_positions(df, keys, row_id, seed)
        if shuffle
        else add_sorted_positions(df, keys, [row_id])
    )
    batch_exprs = {
        "batch_no": f"position DIV {batch_size}",
        "slot_no": f"int(position % {batch_size})",
    }
    return with_columns(indexed_df, batch_exprs).drop("position")


def sample_groups(
    df: DataFrame, keys: Sequence[str], row_id: str, size: int, seed: int
) -> DataFrame:
    """Sample each group as in :func:`sample_rows`.

    Spark limits each partition to ``size`` rows per group before the shuffle.
    """
    if not keys:
        return sample_rows(df, row_id, size, seed)
    random_order_window = Window.partitionBy(*map(quote, keys)).orderBy(
        F.expr(uniform(seed, "'sample'", quote(row_id)))
    )
    return (
        df.withColumn("_place", F.row_number().over(random_order_window))
        .filter(f"_place <= {size}")
        .drop("_place")
    )


def sample_rows(df: DataFrame, row_id: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or return all rows if there are fewer."""
    return df.orderBy(
        F.expr(uniform(seed, "'sample'", quote(row_id))), quote(row_id)
    ).limit(size)


def _add_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    bucket_keys = [*keys, "_bucket"]
    bucket_sizes_df = aggregate(df, bucket_keys, {"size": "count(*)"})
    end_offsets_df = bucket_sizes_df.withColumn(
        "end",
        F.sum("size").over(Window.partitionBy(*map(quote, keys)).orderBy("_bucket")),
    )
    local_position_expr = f"row_number() OVER (PARTITION BY {quote_all(bucket_keys)} ORDER BY {quote_all(order_by)}) - 1"
    indexed_df = attach(
        with_columns(df, {"position": local_position_expr}),
        end_offsets_df,
        bucket_keys,
        "_span",
    )
    return with_columns(
        indexed_df, {"position": "_span.end - _span.size + position"}
    ).drop("_bucket", "_span")
