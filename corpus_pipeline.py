"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory. All stages except the
last preserve the input columns. Null, empty and duplicate values are handled as documented by each operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podsift.llm.decontamination import Decontaminator
from podsift.llm.jaccard import JaccardJoin
from podsift.llm.packing import cut_pieces, pack
from podsift.llm.pii.replacement import replace_personal_data
from podsift.llm.queries import (
    END_OF_DOCUMENT,
    MIN_TOXICITY,
    SEQUENCE,
    get_surrogate_key,
    read_training_labels,
)
from podsift.llm.tables import read_documents, read_table
from podsift.llm.toxicity import fit_toxicity
from podsift.runtime.scratch import temporary_scratch
from podsift.sources.outputs import Output


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop all documents scored as toxic. Empty texts are kept."""
    return docs.filter(
        fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic")).score()
        < MIN_TOXICITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity of 5-word shingles, keeping each group's lowest id and all empty texts."""
    return JaccardJoin(shingle_words=5, threshold=0.8).deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Empty texts are kept."""
    return Decontaminator().remove(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with surrogates, and update ``n_chars`` where the text changed."""
    wrapped_df = docs.select("doc_id", "text", F.struct("*").alias("given"))
    n_chars = F.when(F.size("surrogates") > 0, F.length("text")).otherwise(
        F.col("given.n_chars")
    )
    updated = (
        F.col("given").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return (
        replace_personal_data(wrapped_df, get_surrogate_key(spark))
        .select(updated.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and sequence position. An empty text yields only the end token."""
    return pack(cut_pieces(docs, SEQUENCE.tokens, END_OF_DOCUMENT), SEQUENCE)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", pseudonymize),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each result is written to a Parquet table named after its stage, under ``out_dir`` or the shared directory, and then
    read back. A stage's intermediate files are deleted as soon as its result is written.
    """
    docs = read_documents(spark, sf_dir)
    output = Output(spark, out_dir)
    for name, apply_stage in STAGES:
        with temporary_scratch():
            docs = output.write(name, apply_stage(spark, docs, sf_dir))
    return docs
