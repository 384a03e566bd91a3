"""Storage and cleanup of intermediate results.

Everything is written under the shared folder set by ``spark.checkpoint.dir``, so it survives executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from deskpulse import folders
from deskpulse.session import is_local_mode, get_shuffle_partitions

# The sample used to choose partition boundaries grows with the number of shuffle partitions.
MIN_STATISTICS_BYTES = 16 * 2**20
STATISTICS_BYTES_PER_PARTITION = 2**20

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by the driver and all executors."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the enclosing `scratch_scope` exits, or otherwise at application exit."""
    location = f"{get_shared_folder(spark)}/deskpulse-{uuid.uuid4().hex}"
    filesystem, path = folders.resolve_path(spark, location)
    filesystem.mkdirs(path)
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is None:
        filesystem.deleteOnExit(path)
    else:
        scoped_folders.append(location)
    return location


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so long-running streams do not accumulate them."""
    scoped_folders: list[str] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for location in scoped_folders:
            filesystem, path = folders.resolve_path(spark, location)
            filesystem.delete(path, True)


def get_input_bytes(frame: DataFrame) -> int:
    """Return the total input size of ``frame`` in bytes, based on file listings. Does not trigger a Spark job."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def sample_for_statistics(frame: DataFrame) -> DataFrame:
    """Sample ``frame`` to estimate its value distribution. Use only to choose partitions, never to compute results."""
    target_bytes = max(
        MIN_STATISTICS_BYTES,
        STATISTICS_BYTES_PER_PARTITION * get_shuffle_partitions(frame.sparkSession),
    )
    return frame.sample(min(target_bytes / max(get_input_bytes(frame), 1), 1.0), seed=0)


def materialize(
    frame: DataFrame,
    partition_by: str | None = None,
    read_in: SparkSession | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write ``frame`` to scratch space and read it back, which truncates its lineage and provides size statistics.

    If the result must outlive the current `scratch_scope`, pass a ``folder`` created with `create_scratch_folder`
    before entering the scope.
    """
    spark = read_in or frame.sparkSession
    location = f"{folder or create_scratch_folder(spark)}/rows"
    # Dictionary encoding adds 50% to the write time, which is not worth it for files read only once or twice.
    frame.write.option("parquet.enable.dictionary", False).parquet(
        location, partitionBy=partition_by
    )
    return spark.read.schema(frame.schema).parquet(location)


def materialize_if_needed(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` for repeated reads, unless it is just a filtered scan."""
    plan = frame._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "RepartitionByExpression"):
        plan = plan.child()
    return frame if plan.nodeName() == "LogicalRelation" else materialize(frame)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` on the executors and unpersist it on exit. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results. Any failure is raised after all finish."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
