"""Joins that handle skewed and high-cardinality keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from podsift.functions.sql import with_columns, literal, quote, quote_all
from podsift.layout import DEFAULT_SEED, SPLIT, SPLITS
from podsift.runtime.limits import MAX_BROADCAST_BYTES, HOT_KEY_ROWS
from podsift.runtime.scratch import collect_or_checkpoint, pin
from podsift.runtime.session import get_shuffle_partitions

MAX_HOT_KEYS = 2_000
HOT_KEY_SAMPLE_HITS = 20
MAX_PLAIN_KEYS = 4


class Lookup:
    """A materialized lookup table with one row per key, such as a median per lot.

    Global and per-split values are inlined into the query plan as literals, which avoids a join.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str] = ()):
        self.keys = tuple(keys)
        self.columns = [name for name in lookup_df.columns if name not in self.keys]
        self.facts = (
            collect_or_checkpoint(lookup_df, len(SPLITS))
            if set(keys) <= {SPLIT}
            else pin(lookup_df)
        )

    def attach(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the lookup values for each row's key as a struct column, which is null for unmatched keys."""
        packed = self.facts.selectExpr(
            *map(quote, self.keys), f"struct({quote_all(self.columns)}) AS {output_col}"
        )
        if not self.facts.isLocal():
            return join_on(df, packed, self.keys, "left")
        struct_type = packed.schema.toNullable()[output_col].dataType
        lookup_expr = F.lit(None).cast(struct_type)
        for *key, values in packed.collect():
            constant = F.expr(literal(values.asDict(recursive=True))).cast(struct_type)
            lookup_expr = (
                F.when(F.expr(f"{SPLIT} <=> {literal(*key)}"), constant).otherwise(
                    lookup_expr
                )
                if key
                else constant
            )
        return df.withColumn(output_col, lookup_expr)

    def rewrite(self, df: DataFrame, template: str) -> DataFrame:
        """Apply a SQL template to each column in the lookup. ``{c}`` is the column and ``{fact}`` its lookup value."""
        expressions = {
            name: template.format(c=quote(name), fact=f"_facts.{quote(name)}")
            for name in self.columns
        }
        return with_columns(self.attach(df, "_facts"), expressions).drop("_facts")


def attach(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Build a single-use :class:`Lookup` and attach it to ``df``."""
    return Lookup(lookup_df, keys).attach(df, output_col)


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. ``right`` is read twice, so it should be materialized.

    ``right`` is broadcast if it is small enough. Otherwise both sides are shuffled and hot keys are salted: their rows
    in ``left`` are salted by input partition, and the matching rows in ``right`` are replicated for every salt value.
    """
    if fits_broadcast(right):
        return null_safe_join(left, F.broadcast(right), keys, how)
    key_hash = f"xxhash64({quote_all(keys)})"
    hot_keys = _find_hot_keys(left, key_hash)
    if not hot_keys:
        return null_safe_join(left, right, keys, how)
    is_hot = f"{key_hash} IN ({', '.join(f'{key}L' for key in hot_keys)})"
    n_salts = get_shuffle_partitions(left.sparkSession)
    salted = with_columns(
        left, {"_salt": f"IF({is_hot}, spark_partition_id() % {n_salts}, 0)"}
    )
    replicated = with_columns(
        right, {"_salt": f"explode(sequence(0, IF({is_hot}, {n_salts - 1}, 0)))"}
    )
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join. It does not handle skew, so it is best suited to aggregated inputs."""
    if len(keys) <= MAX_PLAIN_KEYS:
        key_aliases = {f"_key_{index}": quote(key) for index, key in enumerate(keys)}
        condition = " AND ".join(
            f"{key} <=> {alias}" for alias, key in key_aliases.items()
        )
    else:
        # Shuffle and sort on one hash instead of many columns. BETWEEN checks equality without adding a join key.
        key_struct = f"struct({quote_all(keys)})"
        key_aliases = {"_keys": key_struct}
        condition = f"xxhash64({key_struct}) = xxhash64(_keys) AND {key_struct} BETWEEN _keys AND _keys"
    return left.join(
        with_columns(right, key_aliases).drop(*keys), F.expr(condition), how
    ).drop(*key_aliases)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast, scanning it to estimate its size unless it is local."""
    if df.isLocal():
        return True
    max_bytes = MAX_BROADCAST_BYTES.of(df.sparkSession)
    row_bytes = " + ".join(
        _bytes(quote(field.name), field.dataType) for field in df.schema
    )
    return (df.selectExpr(f"sum({row_bytes})").first()[0] or 0) <= max_bytes


def _find_hot_keys(df: DataFrame, key_expr: str) -> list[int]:
    """Detect hot keys by sampling. A missed key is still joined correctly, just without salting."""
    fraction = min(1.0, HOT_KEY_SAMPLE_HITS / HOT_KEY_ROWS.of(df.sparkSession))
    key_counts = (
        df.sample(fraction, DEFAULT_SEED)
        .groupBy(F.expr(key_expr).alias("value"))
        .count()
    )
    top_keys = (
        key_counts.filter(f"count >= {HOT_KEY_SAMPLE_HITS}")
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return [row.value for row in top_keys]


def _bytes(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            _bytes(f"{expr}.{quote(field.name)}", field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        item_bytes = _bytes("item", data_type.elementType)
        return f"coalesce(aggregate({expr}, 16L, (total, item) -> total + {item_bytes}), 8L)"
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce(octet_length({expr}) + 8L, 8L)"
    return "8L"
