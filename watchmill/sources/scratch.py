"""Intermediate tables written to the cluster's shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from watchmill.sources.filesystem import OwnFolder, SharedPath

# This process's scratch folder in each checkpoint directory, and the folder of the innermost ``scratch_scope``.
_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="watchmill-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _application_folders:
        _application_folders[checkpoint_dir] = str(
            SharedPath(spark, checkpoint_dir).child_until_exit("watchmill-scratch")
        )
    return _application_folders[checkpoint_dir]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables written in this context on exit, so that they do not accumulate in long-running jobs.

    DataFrames backed by these tables cannot be used afterwards.
    """
    with SharedPath(spark, _get_application_folder(spark)).temporary_child(
        "scope"
    ) as folder:
        token = _scope_folder.set(str(folder))
        try:
            yield
        finally:
            _scope_folder.reset(token)


def _get_scratch_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _get_application_folder(spark)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path, deleted when the current ``scratch_scope`` (or else the application) exits."""
    return f"{_get_scratch_folder(spark)}/{uuid.uuid4().hex}"


def read_folder(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read a Parquet folder with all columns, including partition columns, in ``schema`` order."""
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(*schema.names)


def write_folder(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``rows`` to a new Parquet folder."""
    # The path is not exposed to readers until the write completes, so no _SUCCESS marker is needed.
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.options(**options or {}).parquet(
        path, partitionBy=list(partition_by) or None
    )


def write_and_reopen(
    rows: DataFrame,
    path: str,
    spark: SparkSession | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and read them back, using ``spark`` if provided."""
    write_folder(rows, path, partition_by)
    return read_folder(spark or rows.sparkSession, rows.schema, path)


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage.

    Unlike a checkpoint, a written table has size statistics and supports column pruning. Spark therefore
    broadcasts it only when it is small, and each consumer reads only the columns it needs.
    """
    return write_and_reopen(
        rows, new_scratch_path(spark or rows.sparkSession), spark, partition_by
    )


class IterationTables:
    """Scratch tables for an iterative job. Disk usage depends on the current state, not the number of iterations."""

    def __init__(self, spark: SparkSession):
        self._parent = SharedPath(spark, _get_scratch_folder(spark))
        self._folders: list[OwnFolder] = []

    def write(self, rows: DataFrame) -> DataFrame:
        """Like ``materialize``, but the table is deleted once it is superseded."""
        folder = self._parent.new_child("pass")
        self._folders.append(folder)
        return write_and_reopen(rows, f"{folder}/rows")

    @contextmanager
    def superseding(self) -> Iterator[None]:
        """Delete all previous tables after the block completes. The block must write the entire new state."""
        previous_folders, self._folders = self._folders, []
        yield
        for folder in previous_folders:
            folder.remove()


class AppendOnlyTable:
    """A scratch table that accumulates rows across iterations. One scan reads them all, so the plan does not grow."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark)
        self._parts = 0

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and read back only the appended rows."""
        self._parts += 1
        return write_and_reopen(rows, f"{self._folder}/part={self._parts}")

    def read(self, schema: StructType) -> DataFrame:
        """Read all rows appended so far using ``schema``. Later appends are not visible to the returned DataFrame."""
        return read_folder(self._spark, schema, self._folder)
