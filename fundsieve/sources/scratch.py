"""Scratch space in the folder that the cluster shares through `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fundsieve.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# The Parquet files mostly contain IDs and names, which Spark's default codec compresses poorly.
CODEC = "zstd"

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("short_lived_folder", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors. By default it is deleted when the application exits."""
    return (
        f"{_scoped_folder.get() or _application_folder(spark)}/{prefix}-{uuid4().hex}"
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch space that this thread allocated within the context."""
    with Folder(spark, _application_folder(spark)).temporary_child() as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to Parquet in scratch space and read it back, so it is computed only once.

    This truncates the lineage and tolerates executor loss. It also gives Spark accurate size statistics
    for choosing between a broadcast join and a shuffle join with skew splitting.
    """
    return _write_and_read_back(
        df, scratch_folder(df.sparkSession, prefix), partition_by
    )


def iterate(
    initial_df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
    prefix: str,
) -> DataFrame:
    """Apply `step` until `is_done`, materializing each result and deleting its temp data and the previous result."""
    spark = initial_df.sparkSession
    path = scratch_folder(spark, prefix)
    state = _write_and_read_back(initial_df, path)
    while not is_done(state):
        previous_path = path
        path = scratch_folder(spark, prefix)
        with short_lived_scratch(spark):
            state = _write_and_read_back(step(state), path)
        Folder(spark, previous_path).remove()
    return state


def _write_and_read_back(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.parquet(path, partitionBy=list(partition_by), compression=CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _application_folder(spark: SparkSession) -> str:
    shared_path = _shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_path)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = Folder(spark, shared_path).child_until_exit(
            "fundsieve"
        )
    return _application_folders[cache_key]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return f"file://{tempfile.gettempdir()}"
