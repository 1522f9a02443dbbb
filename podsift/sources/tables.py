"""Input table schemas and readers. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from podsift.runtime import files
from podsift.runtime.scratch import pin
from podsift.runtime.session import apply_defaults

_RAW_FEATURES_SCHEMA = """
    area bigint, perimeter double, major_axis_length double, minor_axis_length double, aspect_ratio double,
    eccentricity double, convex_area bigint, equiv_diameter double, extent double, solidity string, roundness double,
    compactness string, shape_factor_1 double, shape_factor_2 double, shape_factor_3 double, shape_factor_4 double
"""

SCHEMAS = {
    "shape_samples": f"sample_id bigint, split_name string, lot_id bigint, {_RAW_FEATURES_SCHEMA}, class_label string",
    "belt_scans": (
        f"scan_id bigint, scanner string, lot_id bigint, scanned_at timestamp, received_at timestamp, {_RAW_FEATURES_SCHEMA}"
    ),
    "csv_lines": "delivery_id bigint, split_name string, line_no bigint, line_text string",
    "graded_lines": "delivery_id bigint, split_name string, line_no bigint, line_text string",
    "score_log": (
        "score_id bigint, eval_id bigint, model_name string, split_name string, true_code int, scores array<double>,"
        " scored_at timestamp"
    ),
    "run_documents": "run_id bigint, study_id bigint, run_mode string, finished_at timestamp, json_text string",
    "saved_network": "tensor_name string, dims array<int>, numbers array<double>",
    "embeddings": "vec_id bigint, embedding array<float>",
    "lineitem": (
        "l_orderkey bigint, l_linenumber int, l_quantity double, l_extendedprice double, l_discount double,"
        " l_tax double, l_returnflag string"
    ),
}

MIN_BYTES_PER_TASK = 128 * 2**10
ROW_GROUP_BYTES = 128 * 2**20
MAX_BYTES_PER_BATCH = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return (
        apply_defaults(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with enough parallelism for multiple expensive passes.

    A Parquet row group is read by a single task, so a table with fewer files than cores and too little data for one
    row group per core is repartitioned and checkpointed first. Larger tables are read directly.
    """
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    n_files, n_bytes = files.get_file_count_and_size(
        spark, f"{data_dir}/{name}.parquet"
    )
    n_tasks = min(n_cores, n_bytes // MIN_BYTES_PER_TASK)
    return (
        pin(df.repartition(n_tasks))
        if n_files < n_tasks and n_bytes < n_cores * ROW_GROUP_BYTES
        else df
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream with a bounded micro-batch size."""
    reader = (
        apply_defaults(spark)
        .readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    )
    # The file stream source rejects a plain path to a single file, but accepts a glob matching a file or directory.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
