"""Helpers for building expressions as SQL strings.

Most operators in this package apply one expression to many columns. With ``Column`` objects, every operation on every
column is a separate JVM call; a SQL string needs only one call for the whole expression.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> str:
    """Quote column names and join them into a comma-separated list."""
    return ", ".join(map(quote, names))


def literal(value) -> str:
    """Convert a Python value to a SQL literal. Mappings become structs and other collections become arrays."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, Mapping):
        return struct({name: literal(item) for name, item in value.items()})
    return array(map(literal, value))


def array(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {expression}' for name, expression in fields.items())})"


def column_expressions(columns: Iterable[str], template: str) -> dict[str, str]:
    """Map each column name to an expression, substituting the quoted column for ``{c}`` in the template."""
    return {name: template.replace("{c}", quote(name)) for name in columns}


def count_matching_columns(columns: Iterable[str], condition: str) -> str:
    """Count the columns in each row that satisfy ``condition``, a :func:`column_expressions` template."""
    return " + ".join(column_expressions(columns, f"IF({condition}, 1, 0)").values())


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def aggregate(
    df: DataFrame, keys: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    aggregates = [
        F.expr(f"{expression} AS {quote(name)}")
        for name, expression in expressions.items()
    ]
    return df.groupBy(*map(quote, keys)).agg(*aggregates)


def select_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select columns by their exact names, which may contain dots or spaces."""
    return df.selectExpr(*map(quote, columns))


def rename_by_position(df: DataFrame) -> DataFrame:
    """Rename the columns to ``_0``, ``_1`` and so on, because ``mapInArrow`` fails on names that contain dots."""
    return df.toDF(*(f"_{index}" for index in range(len(df.columns))))


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    expressions: Mapping[str, str],
    name: str = "feature",
) -> DataFrame:
    """Unpivot to one row per input row and expression, with ``id_columns``, the expression name and its ``value``."""
    long_df = df.selectExpr(
        *map(quote, id_columns),
        f"posexplode({array(expressions.values())}) AS (_place, value)",
    )
    return long_df.selectExpr(
        *map(quote, id_columns),
        f"{literal(list(expressions))}[_place] AS {quote(name)}",
        "value",
    )


def to_long_format(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and column, with the keys, the column index as ``_column``, and ``_value``.

    The code generated for many aggregates over many columns is too large for the JVM to compile. In long format it
    stays small regardless of table width, and map-side aggregation still avoids shuffling the exploded rows.
    """
    return df.selectExpr(
        *map(quote, keys),
        f"posexplode({array(map(quote, columns))}) AS (_column, _value)",
    )


def to_wide_format(
    long_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Pivot to wide format, reversing :func:`to_long_format`. Expects one row per group and column."""
    grouped_df = aggregate(
        long_df, keys, {"_values": "map_from_entries(collect_list((_column, _value)))"}
    )
    values = (
        f"try_element_at(_values, {index}) AS {quote(name)}"
        for index, name in enumerate(columns)
    )
    return grouped_df.selectExpr(*map(quote, keys), *values)


def aggregate_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], template: str
) -> DataFrame:
    """Group by ``keys`` and apply the same aggregate, a :func:`column_expressions` template, to each column."""
    agg_df = aggregate(
        to_long_format(df, keys, columns),
        [*keys, "_column"],
        column_expressions(["_value"], template),
    )
    return to_wide_format(agg_df, keys, columns)
