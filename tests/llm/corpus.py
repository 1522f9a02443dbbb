"""Synthetic text generators and brute-force reference helpers for the corpus tests."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from podsift.runtime.session import create_small_df

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "score label key words shingles weight component_id length offset row edits item_id n_shingles salt".split()


def generate_text(
    seed: object, n_words: int, syllables: str = "ka lo mi ne su ta ri vo be du po fa"
) -> str:
    """Generate ``n_words`` random words of two to four syllables each."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with random tokens."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def documents(
    spark, texts: Mapping[int | None, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus conflicting columns that must not affect any operator."""
    df = create_small_df(
        spark,
        texts.items() if isinstance(texts, Mapping) else texts,
        "doc_id bigint, text string",
    )
    return with_conflicting_columns(df.coalesce(2))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in ``CONFLICTING_COLUMNS`` that is not already present."""
    return df.selectExpr(
        "*",
        *(
            f"'other' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sort_nulls_first(map(tuple, df.select(*columns or "*").collect()))


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in ascending order with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
