"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lakemetrics.lake import Lake
from lakemetrics.sources.files import Folder


class _Scope(NamedTuple):
    folder: str
    cleanup: ExitStack


_scope: ContextVar[_Scope | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="lakemetrics-"))
    root = configured_dir or sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{sc.applicationId}"


def make_unique_name(prefix: str) -> str:
    """Generate a folder or catalog name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write this thread's scratch files within the block to one folder, and delete it on exit.

    DataFrames built inside may depend on those files, so consume them before the block ends.
    """
    shared_folder = Folder(spark, get_shared_folder(spark))
    with shared_folder.staging() as name, ExitStack() as cleanup:
        token = _scope.set(_Scope(f"{shared_folder.path}/{name}", cleanup))
        try:
            yield
        finally:
            _scope.reset(token)


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    scope = _scope.get()
    return f"{scope.folder if scope else get_shared_folder(spark)}/{make_unique_name(prefix)}"


def create_scratch_lake(spark: SparkSession, **settings: str) -> Lake:
    """Create an empty lake with its own namespace, to isolate a run from production data."""
    return Lake(new_scratch_folder(spark, "lake"), make_unique_name("lake"), **settings)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute a DataFrame once, write it as Parquet to scratch storage and read it back.

    This truncates lineage and gives Spark accurate size statistics. In a later join the result is
    broadcast only if it is under the session's broadcast threshold. Otherwise both sides are plain
    shuffles, which is the plan shape that AQE skew join optimization requires.
    """
    path = new_scratch_folder(df.sparkSession, "result")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to reliable storage, preserving its partitions and their row order."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (scope := _scope.get()) is not None:
        # Spark just created this folder for this checkpoint alone. It is outside the scope's
        # folder, so register it for cleanup separately.
        path = (
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        scope.cleanup.enter_context(Folder(df.sparkSession, path).temporary())
    return checkpointed_df
