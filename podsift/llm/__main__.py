"""CLI for the corpus jobs: ``python -m podsift.llm <job> --data-dir <tables> [--out-dir <folder>]``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from podsift.cli import main
from podsift.llm import queries
from podsift.sources.outputs import Output


def with_table_output(job: Callable[[SparkSession, str], DataFrame]) -> Callable:
    """Wrap a job so that it writes its result to a table named after the job."""

    def run_and_write(
        spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> DataFrame:
        return Output(spark, out_dir).write(job.__name__, job(spark, data_dir))

    run_and_write.__doc__ = job.__doc__
    return run_and_write


JOBS = {name: with_table_output(getattr(queries, name)) for name in queries.__all__}

if __name__ == "__main__":
    main(jobs=JOBS)
