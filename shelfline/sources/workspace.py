"""Intermediate storage in the cluster's shared folder, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfline.sources.folders import temporary_folder

type Store = Callable[..., DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="shelfline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/shelfline/{purpose}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name``: under ``output_dir`` if given (stable across reruns), otherwise a unique path."""
    return (
        new_folder(spark, name)
        if output_dir is None
        else f"{output_dir.rstrip('/')}/{name}"
    )


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This truncates the lineage, avoids recomputation after executor loss, and gives the planner accurate size statistics.
    """
    return _write_and_read_back(df, new_folder(df.sparkSession, purpose))


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are deleted on exit.

    Column names passed after the DataFrame become partition columns, enabling partition pruning on read.
    """
    with temporary_folder(
        spark, f"{shared_folder(spark)}/shelfline", purpose
    ) as folder:
        yield lambda df, *partition_by: _write_and_read_back(
            df, f"{folder}/{uuid.uuid4().hex}", *partition_by
        )


def _write_and_read_back(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)
