"""Size-checked collect and broadcast helpers, and storage that survives executor loss."""

from __future__ import annotations

import pickle
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_BYTES = 512 << 20
MAX_LOOKUP_ROWS = 5_000_000
MAX_LOOKUP_BYTES = 128 << 20
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class TooLargeError(ValueError):
    """Raised when an object that must fit in a single process, such as a model, exceeds its size limit."""


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, or raise if it has more than ``limit`` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise TooLargeError(f"found more than {limit:,} {description}")
    return collected


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local tuples, with a size known to the optimizer."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def snapshot(rows: DataFrame, limit: int, description: str) -> DataFrame:
    """Collect a small result into a local DataFrame that no longer depends on any cache or input."""
    return create_local_df(
        rows.sparkSession, collect_bounded(rows, limit, description), rows.schema
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint the lookup side of a join and add a broadcast hint if it is within the size limits.

    Size is measured as JSON on the executors, so no rows reach the driver before the size is known.
    """
    checkpointed_df = checkpoint(rows)
    n_rows, n_bytes = checkpointed_df.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*")))))
    ).first()
    return (
        F.broadcast(checkpointed_df)
        if n_rows <= MAX_LOOKUP_ROWS and n_bytes <= MAX_LOOKUP_BYTES
        else checkpointed_df
    )


class _Pickled:
    """Wrapper that unpickles to the object serialized in ``payload``."""

    def __init__(self, payload: bytes):
        self.payload = payload

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.payload,)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model together with its class definition, after checking its serialized size."""
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_BROADCAST_BYTES:
        raise TooLargeError(
            f"a model of {len(payload):,} bytes is too large to broadcast"
        )
    return spark.sparkContext.broadcast(_Pickled(payload))


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="outskirts-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/outskirts/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` as Parquet to the shared folder and return a DataFrame that reads it back.

    Downstream steps benefit from column pruning. Spark also gets accurate size statistics, so a join
    can broadcast the table if it is small, or split skewed keys on the other side if it is not.
    Upstream shuffle files are never reused, so shuffle cleanup is enabled to free disk space immediately.
    """
    return _write_and_reload(new_scratch_folder(rows.sparkSession, purpose), rows)


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Context manager version of :func:`materialize` that deletes its scratch folder on exit."""
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, purpose)
    materialized_df = _write_and_reload(folder, rows)
    try:
        yield materialized_df
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _write_and_reload(path: str, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    previous_setting = spark.conf.get(RELEASE_SHUFFLES)
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(RELEASE_SHUFFLES, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(at_once or max(len(actions), 1)) as pool:
        futures = [pool.submit(with_job_properties(action)) for action in actions]
        return [future.result() for future in futures]
