"""Job output storage with atomic commits.

Overwriting a directory deletes the old result before the new one exists. Instead, every write goes to a new ``commit=``
subdirectory and becomes visible only once its marker file exists. An interrupted job therefore leaves the previous
result readable, and a job can read the table it is replacing. Nothing is ever deleted.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from podsift.functions.sql import aggregate, select_columns
from podsift.operators.joins import attach
from podsift.runtime import files
from podsift.runtime.scratch import make_unique_dir_path
from podsift.runtime.session import map_concurrently

# Compact consecutive small commits above this count. Large ones are skipped so the cost does not grow with the table.
MAX_SMALL_COMMITS = 32
SMALL_COMMIT_BYTES = 64 * 2**20


class _Commit(NamedTuple):
    """A committed write that supersedes all earlier commits numbered ``since`` or higher."""

    number: str
    since: str
    token: str
    attempt: str

    def __str__(self) -> str:
        return "-".join(self)


@dataclass(frozen=True)
class Table:
    """An output table that supports one writer at a time.

    With ``keys``, appending is an upsert: new rows replace all rows with the same key from earlier commits. For
    custom merge logic, ``condense`` takes the rows of multiple commits and returns the ones to retain.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    condense: Callable[[DataFrame], DataFrame] | None = None

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits())

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and read the result back."""
        self._commit(df, since=_format_commit_number(0))
        return self.read()

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows. Already committed micro-batches are skipped, which makes replays idempotent."""
        if batch_id is not None and self.has_batch(batch_id):
            return
        self._commit(df, batch_id=batch_id)
        live_commits = self._live_commits()
        if len(live_commits) > MAX_SMALL_COMMITS:
            small_commits = list(
                takewhile(
                    lambda commit: self._bytes(commit) < SMALL_COMMIT_BYTES,
                    reversed(live_commits),
                )
            )[::-1]
            if len(small_commits) > MAX_SMALL_COMMITS:
                self._commit(self._read(small_commits), since=small_commits[0].since)

    def compact_if_doubled(self) -> None:
        """Rewrite the table without superseded rows if it has doubled in size, keeping total compaction cost linear."""
        sizes = [self._bytes(commit) for commit in self._live_commits()]
        if len(sizes) > 1 and sum(sizes[1:]) >= sizes[0]:
            self.replace(self.read())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch has already been committed."""
        return any(commit.token == str(batch_id) for commit in self._commits())

    def read(self) -> DataFrame:
        """Read the current snapshot using its stored schema. Raise ``FileNotFoundError`` if there are no commits."""
        live_commits = self._live_commits()
        if not live_commits:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return self._read(live_commits)

    def obsolete_folders(self) -> list[str]:
        """List the directories of superseded commits, which a retention job may delete once no reader needs them."""
        live_commits = set(self._live_commits())
        return [
            self._folder(commit)
            for commit in self._commits()
            if commit not in live_commits
        ]

    def _read(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = StructType.fromJson(
            json.loads(files.read_bytes(self.spark, self._marker(commits[-1])))
        )
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .option("basePath", self.path)
        )
        df = reader.load([self._folder(commit) for commit in commits])
        if self.keys and len(commits) > 1 and "commit" in df.columns:
            updates = aggregate(
                df.filter(f"commit > '{commits[0]}'"),
                self.keys,
                {"commit": "max(commit)"},
            )
            df = attach(df, updates, self.keys, "_newest").filter(
                "_newest IS NULL OR commit = _newest.commit"
            )
        if self.condense and len(commits) > 1:
            df = self.condense(select_columns(df, *schema.names))
        return select_columns(df, *schema.names)

    def _commit(
        self, df: DataFrame, since: str | None = None, batch_id: int | None = None
    ) -> None:
        number = _format_commit_number(len(self._commits()))
        token = "job" if batch_id is None else str(batch_id)
        commit = _Commit(number, since or number, token, uuid.uuid4().hex[:12])
        df.write.format(self.file_format).partitionBy(*self.partition_by).save(
            self._folder(commit)
        )
        files.write_bytes_atomic(
            self.spark, self._marker(commit), df.schema.json().encode()
        )

    def _commits(self) -> list[_Commit]:
        return [
            _Commit(*name.split("-"))
            for name in files.list_names(self.spark, f"{self.path}/_commits")
        ]

    def _live_commits(self) -> list[_Commit]:
        live_commits = []
        for commit in reversed(self._commits()):
            if not live_commits or commit.number < live_commits[-1].since:
                live_commits.append(commit)
        return live_commits[::-1]

    def _bytes(self, commit: _Commit) -> int:
        return files.get_file_count_and_size(self.spark, self._folder(commit))[1]

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/commit={commit}"

    def _marker(self, commit: _Commit) -> str:
        return f"{self.path}/_commits/{commit}"


def _format_commit_number(number: int) -> str:
    return f"{number:08d}"


class Output:
    """A job's output directory. Defaults to a new directory in shared scratch storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or make_unique_dir_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the output directory."""
        return f"{self.folder}/{name}"

    def table(self, name: str, **options) -> Table:
        """Return the named table, passing ``options`` to :class:`Table`."""
        return Table(self.spark, self.path(name), **options)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace one table and read it back."""
        return self.table(name, partition_by=partition_by).replace(df)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace multiple tables concurrently and read them back."""
        written = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written))

    def save_text(self, name: str, text: str) -> None:
        """Save a new numbered version of a small document, such as fitted parameters."""
        stem, _, extension = name.rpartition(".")
        version = len(files.list_names(self.spark, self.path(stem)))
        files.write_bytes_atomic(
            self.spark, self.path(f"{stem}/{version:08d}.{extension}"), text.encode()
        )

    def has_text(self, name: str) -> bool:
        """Return whether any version of the document has been saved."""
        return bool(files.list_names(self.spark, self.path(name.rpartition(".")[0])))

    def load_text(self, name: str) -> str:
        """Load the latest version of a small document. Raise ``FileNotFoundError`` if it was never saved."""
        folder = self.path(name.rpartition(".")[0])
        versions = files.list_names(self.spark, folder)
        if not versions:
            raise FileNotFoundError(f"nothing has been saved to {folder}")
        return files.read_bytes(self.spark, f"{folder}/{versions[-1]}").decode()
