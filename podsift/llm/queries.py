"""Corpus jobs. Each applies one operator with production settings to a full table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podsift.llm.chat_format import format_turns
from podsift.llm.decontamination import Decontaminator
from podsift.llm.embedding_dedup import near_duplicate_vectors
from podsift.llm.jaccard import JaccardJoin
from podsift.llm.language import fit_language_identifier
from podsift.llm.packing import BestFitPacker, cut_pieces, pack
from podsift.llm.pii.replacement import replace_personal_data
from podsift.llm.quality import KernelRidge, text_statistics
from podsift.llm.tables import in_fold, read_documents, read_table
from podsift.llm.token_counts import truncation_stats, length_histogram
from podsift.llm.toxicity import fit_toxicity
from podsift.runtime.scratch import stage

__all__ = [
    "count_tokens",
    "flag_benchmark_passages",
    "format_chats",
    "group_similar_documents",
    "group_similar_embeddings",
    "identify_languages",
    "pack_documents",
    "pseudonymize_documents",
    "score_quality",
    "score_toxicity",
]

SEQUENCE = BestFitPacker(tokens=4_096)
END_OF_DOCUMENT = 1
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
# Spark redacts settings with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.podsift.surrogateSecret"


def read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read ``doc_id`` and ``column`` (as ``label``) from the ``labels`` table, excluding the 20% holdout set."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~in_fold(0, 5))
        .select("doc_id", F.col(column).alias("label"))
    )


def get_surrogate_key(spark: SparkSession) -> bytes | None:
    """Return the secret key for generating PII surrogates, or ``None`` if it is not configured."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "").encode() or None


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents.

    ``lang_pred`` holds the top prediction even when it is ``rejected`` for a low ``margin``.
    """
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    prediction = fit_language_identifier(docs.filter(~held_out)).identify()
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    ).selectExpr(
        "doc_id",
        "held_out",
        "verdict.best_lang AS lang_pred",
        "verdict.score",
        "verdict.margin",
        "verdict.rejected",
    )


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the chat template to each conversation, returning its text and the spans to train on."""
    return format_turns(read_table(spark, data_dir, "conversations"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on 80% of the labels."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    scored = docs.select(
        "doc_id", in_fold(0, 5).alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_TOXICITY).cast("int"))


def flag_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains an exact or near match of a ``benchmark`` item."""
    return Decontaminator().flag(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and credentials with surrogates, returning each document's text and the surrogate positions."""
    replaced = replace_personal_data(
        read_documents(spark, data_dir).select("doc_id", "text"),
        get_surrogate_key(spark),
    )
    return replaced.withColumn("n_replaced", F.size("surrogates"))


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label vectors with cosine similarity >= 0.93, and mark the first of each group as kept."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have Jaccard similarity >= 0.9."""
    return JaccardJoin(shingle_words=3, threshold=0.9).classes(
        read_documents(spark, data_dir)
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 80% of the labels."""
    doc_stats = stage(
        read_documents(spark, data_dir).select(
            "doc_id", text_statistics().alias("statistics")
        )
    )
    model = KernelRidge().fit(
        doc_stats.join(read_training_labels(spark, data_dir, "quality"), "doc_id")
    )
    scored = doc_stats.select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        model.score("statistics").alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document and token truncation statistics for every context limit up to the longest document."""
    return truncation_stats(length_histogram(read_documents(spark, data_dir)))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the packing of all documents into 4,096-token sequences, replacing each chunk's ids with a checksum."""
    chunks = cut_pieces(
        read_documents(spark, data_dir), SEQUENCE.tokens, END_OF_DOCUMENT
    )
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE)
