"""Parquet tables with atomic writes.

Spark's built-in overwrite deletes the old files before the new ones exist. Here, every write goes to a new
version folder and becomes visible only once its commit marker exists, so a failed job leaves the
table unchanged, and a job can read the table it is overwriting. Nothing is ever deleted:
:meth:`Table.obsolete_folders` lists the folders that a retention job may remove.

    <path>/version=00000001-overwrite-<tag>/[<partition column>=<value>/]part-*.parquet

Jobs use only the public methods, each of which maps to a single Delta Lake or Iceberg statement. Migrating
to either format only requires changing this module.
"""

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import cached_property, lru_cache
from typing import NamedTuple, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shelfline.errors import MissingTableError
from shelfline.operators.joins import lookup
from shelfline.schemas import to_ddl
from shelfline.sources.folders import Folder

_COMMIT_MARKER = "_COMMITTED"
_APPEND = "append"
_OVERWRITE = "overwrite"
_PATCH = "patch"


class _Write(NamedTuple):
    number: int
    kind: str
    tag: str

    @classmethod
    def of_folder(cls, name: str) -> Self:
        number, kind, tag = name.removeprefix("version=").split("-", 2)
        return cls(int(number), kind, tag)

    @property
    def folder(self) -> str:
        return f"version={self.number:08d}-{self.kind}-{self.tag}"


class Table:
    """A versioned table at ``path`` on any Hadoop file system. A table with no commits reads as empty.

    Appends and overwrites of different partitions may run concurrently; a full overwrite needs exclusive write access.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = columns
        self.partition_by = partition_by
        self._root = Folder(spark, self.path)
        self._contents: dict[_Write, list[str]] = {}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions. Later writes are not visible."""
        folders = self.current_folders()
        return self.scan(
            [
                name
                for name in folders
                if partitions is None or _partition_value(name) in partitions
            ]
        )

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        """Append rows. A ``tag`` makes the append idempotent: it is skipped if that tag is already committed."""
        if tag is None or not self.has_write(tag):
            self._complete(self._write(rows, _APPEND, tag))

    def has_write(self, tag: str) -> bool:
        """Return whether an append with this tag has been committed."""
        return any(
            write.tag == tag and self._is_complete(write) for write in self._writes()
        )

    def overwrite(self, rows: DataFrame, **options: str | int) -> None:
        """Overwrite the entire table. ``options`` are passed to the Parquet writer."""
        self._complete(self._write(rows, _OVERWRITE, **options))

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving all other partitions untouched."""
        self._complete(self._write(rows, _PATCH))

    def replace_matching(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Upsert ``rows``, matching on the partition column and ``columns``, and return them as written."""
        write = self._write(rows, _PATCH)
        written = self.scan([f"{self.path}/{write.folder}"])
        join_keys = [self.partition_by, *columns]
        if overlapping := self.partitions() & set(
            map(_partition_value, self._root.names(write.folder))
        ):
            unmatched = lookup(
                self.read(overlapping),
                written.select(*join_keys).distinct(),
                join_keys,
                how="left_anti",
            )
            unmatched.write.parquet(
                f"{self.path}/{write.folder}",
                mode="append",
                partitionBy=self.partition_by,
            )
        self._complete(write)
        return written

    def partitions(self) -> set[str]:
        """Return the partition values as strings."""
        return set(map(_partition_value, self.current_folders()))

    def writes_since_overwrite(self) -> int:
        """Count the committed writes that a read must combine, including the last full overwrite."""
        return len(list(self._current_writes()))

    def current_folders(self) -> list[str]:
        """List the data folders in the current snapshot."""
        if self.partition_by is None:
            return [f"{self.path}/{write.folder}" for write in self._current_writes()]
        folders, overwritten = [], set()
        for write in self._current_writes():
            partition_folders = [
                name
                for name in self._contents[write]
                if name.startswith(f"{self.partition_by}=")
            ]
            folders += [
                f"{self.path}/{write.folder}/{name}"
                for name in partition_folders
                if name not in overwritten
            ]
            if write.kind == _PATCH:
                overwritten.update(partition_folders)
        return folders

    def obsolete_folders(self) -> list[str]:
        """List committed version folders that the snapshot no longer needs. Running jobs may still read them."""
        committed = list(filter(self._is_complete, self._writes()))
        referenced = {
            folder.removeprefix(self.path).split("/")[1]
            for folder in self.current_folders()
        }
        referenced.update(
            write.folder for write in self._current_writes() if write.kind == _OVERWRITE
        )
        return [
            f"{self.path}/{write.folder}"
            for write in committed
            if write.folder not in referenced
        ]

    def generation(self) -> int:
        """Return the version number of the last full overwrite, or 0 if there was none."""
        return next(
            (
                write.number
                for write in self._current_writes()
                if write.kind == _OVERWRITE
            ),
            0,
        )

    def scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the given folders, taken from a current or earlier result of :meth:`current_folders`."""
        if not folders:
            return empty_table(self.spark, self.columns)
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "basePath", self.path
        )
        return reader.parquet(*folders).selectExpr(*self.columns)

    def _write(
        self, rows: DataFrame, kind: str, tag: str | None = None, **options: str | int
    ) -> _Write:
        if kind == _PATCH and self.partition_by is None:
            raise ValueError(f"the table at {self.path} has no partitions")
        write = self._next_write(kind, tag)
        rows.write.options(**options).parquet(
            f"{self.path}/{write.folder}", partitionBy=self.partition_by
        )
        return write

    def _next_write(self, kind: str, tag: str | None) -> _Write:
        return _Write(
            1 + next((latest.number for latest in self._writes()), 0),
            kind,
            tag or uuid.uuid4().hex,
        )

    def _complete(self, write: _Write) -> None:
        self._root.touch(f"{write.folder}/{_COMMIT_MARKER}")

    def _is_complete(self, write: _Write) -> bool:
        """Return whether the write is committed. Committed writes are immutable, so their listings are cached."""
        if write not in self._contents and _COMMIT_MARKER in (
            names := self._root.names(write.folder)
        ):
            self._contents[write] = names
        return write in self._contents

    def _current_writes(self) -> Iterator[_Write]:
        """Yield committed writes, newest first, up to and including the last full overwrite."""
        for write in filter(self._is_complete, self._writes()):
            yield write
            if write.kind == _OVERWRITE:
                return

    def _writes(self) -> list[_Write]:
        folders = (name for name in self._root.names() if name.startswith("version="))
        return sorted(map(_Write.of_folder, folders), reverse=True)


class SingleWriterTable(Table):
    """A table written only by this instance, such as a streaming job's state. Its versions are listed once and cached."""

    @cached_property
    def _known(self) -> list[_Write]:
        return super()._writes()

    def _writes(self) -> list[_Write]:
        return self._known

    def _next_write(self, kind: str, tag: str | None) -> _Write:
        self._known.insert(0, write := super()._next_write(kind, tag))
        return write


class BucketedTables:
    """A stream's output split into one table per bucket, such as a day, and readable as a single table.

    A micro-batch opens only its own buckets, so listing and rewrite costs do not grow with the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        partition_by: str | None = None,
    ) -> None:
        self._root = Folder(spark, path)
        self.scan = Table(spark, path, columns, partition_by).scan
        self.table = lru_cache(maxsize=8)(
            lambda name: Table(spark, f"{path}/bucket={name}", columns, partition_by)
        )

    def tables(self) -> list[Table]:
        """Return the table for each bucket."""
        return [
            self.table(name.removeprefix("bucket="))
            for name in self._root.names()
            if name.startswith("bucket=")
        ]

    def current_folders(self) -> list[str]:
        """List the current data folders across all buckets."""
        return [folder for table in self.tables() for folder in table.current_folders()]

    def read(self) -> DataFrame:
        """Read all buckets as a single DataFrame."""
        return self.scan(self.current_folders())


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, path, dict(rows.dtypes))
    table.overwrite(rows)
    return table.read()


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table last written to ``path`` by :func:`overwrite_table`, inferring the schema from its files."""
    if folders := Table(spark, path, {}).current_folders():
        return spark.read.parquet(*folders)
    raise MissingTableError("read", f"no table is stored at {path}")


def empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are pruned from the plan."""
    null_exprs = [
        f"cast(null as {data_type}) as `{name}`" for name, data_type in columns.items()
    ]
    return spark.range(1).filter("false").selectExpr(*null_exprs)


def _partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])
