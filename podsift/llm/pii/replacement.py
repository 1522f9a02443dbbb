"""Pseudonymize PII across a corpus using a consistent one-to-one mapping from entities to surrogates."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podsift.layout import DataError
from podsift.llm.batches import map_texts
from podsift.llm.pii.detection import find_mentions
from podsift.llm.pii.surrogates import generate_surrogate, format_surrogate
from podsift.operators.joins import join_on
from podsift.runtime.scratch import stage

ENTITY_KEYS = ["kind", "value"]
# Attempt numbers for each pass. The first pass resolves nearly all entities, so later ones can try many candidates.
ATTEMPT_RANGES = (
    range(0, 2),
    range(2, 18),
    range(18, 82),
    range(82, 338),
    range(338, 1362),
)

_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]
_MENTIONS_TYPE = pa.list_(pa.struct([*_SPAN_FIELDS, ("value", pa.string())]))
_REWRITTEN_TYPE = pa.struct(
    [("text", pa.string()), ("spans", pa.list_(pa.struct(_SPAN_FIELDS)))]
)
_SPANS_SQL = "array<struct<start: int, end: int, kind: string>>"


def replace_personal_data(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Replace PII in ``text`` and list each replacement's ``start``, ``end`` and ``kind`` in ``surrogates``.

    Each entity maps to one surrogate across the corpus, regardless of formatting. Surrogates are unique and never
    collide with a real value. All rows and columns are preserved, except that an existing ``surrogates`` column is
    overwritten. Null texts and texts without mentions are unchanged, and ids may be null or duplicated. If ``key`` is
    omitted, it is derived from all entities in the corpus, which is deterministic but only as hard to guess as they are.
    """
    row_key = F.xxhash64("doc_id", "text").alias("row_key")
    detected = docs.select(row_key, _detect_mentions().alias("found")).select(
        "row_key", F.inline_outer("found")
    )
    mentions = stage(detected.filter("kind IS NOT NULL"))
    entities = stage(mentions.select(*ENTITY_KEYS).distinct())
    replacements = join_on(
        mentions,
        assign_surrogates(entities, key or _derive_key(entities)),
        ENTITY_KEYS,
        "left",
    )
    edit = F.struct("start", "end", "kind", "surrogate")
    edits = stage(
        replacements.groupBy("row_key").agg(
            F.sort_array(F.collect_set(edit)).alias("edits")
        )
    )

    docs_with_edits = join_on(
        docs.select(F.struct("*").alias("row"), row_key), edits, ["row_key"], "left"
    )
    # Only texts with edits are serialized to the Python workers a second time.
    rewritten = _rewrite(
        F.when(F.col("edits").isNotNull(), F.col("row.text")), F.col("edits")
    )
    row = F.col("row").withField("text", F.coalesce("new.text", "row.text"))
    row = row.withField(
        "surrogates", F.coalesce("new.spans", F.array().cast(_SPANS_SQL))
    )
    return (
        docs_with_edits.select("row", rewritten.alias("new"))
        .select(row.alias("row"))
        .select("row.*")
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique ``surrogate`` to each entity. Expects staged, distinct rows of ``kind`` and ``value``.

    Each pass generates candidates for unassigned entities and drops those that match a real value or an assigned
    surrogate. Collisions are resolved by earliest attempt, then smallest value, so the result depends only on the set
    of entities and the key.
    """

    @F.arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(
            kinds.to_pylist(), values.to_pylist(), attempts.to_pylist(), strict=True
        )
        return pa.array([generate_surrogate(key, *args) for args in rows], pa.string())

    unassigned, reserved, assignments = entities, entities.toDF("kind", "surrogate"), []
    for attempts in ATTEMPT_RANGES:
        exploded = unassigned.withColumn(
            "attempt", F.explode(F.sequence(F.lit(attempts[0]), F.lit(attempts[-1])))
        )
        candidates = exploded.groupBy(
            "kind", generate_candidates(*ENTITY_KEYS, "attempt").alias("surrogate")
        )
        assigned = (
            candidates.agg(F.min(F.struct("attempt", "value")).alias("claim"))
            .join(reserved, ["kind", "surrogate"], "anti")
            .groupBy("kind", F.col("claim.value").alias("value"))
            .agg(F.min_by("surrogate", "claim.attempt").alias("surrogate"))
        )
        assignments.append(stage(assigned))
        reserved = reserved.unionByName(assignments[-1].select("kind", "surrogate"))
        unassigned = stage(unassigned.join(assignments[-1], ENTITY_KEYS, "anti"))
        if unassigned.isEmpty():
            return reduce(DataFrame.unionByName, assignments)
    kinds = sorted(row.kind for row in unassigned.select("kind").distinct().collect())
    raise DataError(
        f"the corpus leaves too few unused values to give each entity its own: {', '.join(kinds)}"
    )


def _derive_key(entities: DataFrame) -> bytes:
    digest = F.sha2(F.concat_ws(":", *ENTITY_KEYS), 256)
    parts = (
        F.bit_xor(F.conv(F.substring(digest, 1 + 15 * part, 15), 16, 10).cast("bigint"))
        for part in range(4)
    )
    return repr(tuple(entities.agg(*parts).first())).encode()


def _detect_mentions() -> Column:
    def detect(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(map(tuple, find_mentions(text))) for text in texts.to_pylist()],
            _MENTIONS_TYPE,
        )

    return map_texts(
        "text",
        lambda: detect,
        "array<struct<start: int, end: int, kind: string, value: string>>",
    )


def _rewrite(text: Column, edits: Column) -> Column:
    def apply_edits(doc: str, doc_edits: list[dict]) -> tuple[str, list[tuple]]:
        parts = []
        spans = []
        read_offset = 0
        write_offset = 0
        for edit in doc_edits:
            unchanged = doc[read_offset : edit["start"]]
            surrogate = format_surrogate(
                edit["kind"], edit["surrogate"], doc[edit["start"] : edit["end"]]
            )
            parts += unchanged, surrogate
            read_offset = edit["end"]
            write_offset = write_offset + len(unchanged) + len(surrogate)
            spans.append((write_offset - len(surrogate), write_offset, edit["kind"]))
        return "".join([*parts, doc[read_offset:]]), spans

    @F.arrow_udf(f"text string, spans {_SPANS_SQL}")
    def rewrite_batch(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), edit_lists.to_pylist(), strict=True)
        return pa.array(
            [
                apply_edits(doc, doc_edits) if doc_edits else (None, None)
                for doc, doc_edits in rows
            ],
            _REWRITTEN_TYPE,
        )

    return rewrite_batch(text, edits)
