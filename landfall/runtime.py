"""Shared scratch space, and driver-side helpers that inspect results to control job execution."""

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.location import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_METADATA_ROWS = 200_000
MAX_BROADCAST_BYTES = 10 * 1024 * 1024
CONCURRENT_JOBS = 8

_scratch: ContextVar[Location | None] = ContextVar("scratch", default=None)
_heap_after_release = 0


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> Location:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        qualified_dir = Location(spark, configured_dir).qualified_path
        if (
            current_dir is None
            or Location(spark, current_dir).parent.path != qualified_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
    return Location(spark, sc.getCheckpointDir())


def resolve_output_folder(spark: SparkSession, path: str | None = None) -> Location:
    """Return the folder at ``path``, defaulting to a unique location in the shared folder."""
    if path is not None:
        return Location(spark, path)
    return get_shared_folder(spark) / f"landfall-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back.

    Use this for one side of a join. Spark then knows its actual size and broadcasts it only if it
    is small. If it is large, both sides are plain shuffles, which is the only plan shape in which
    adaptive query execution splits a skewed key on the other side.
    """
    spark = rows.sparkSession
    path = (
        (_scratch.get() or get_shared_folder(spark)) / f"table-{uuid.uuid4().hex}"
    ).path
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def release_driver_memory(spark: SparkSession) -> None:
    """Release unused driver memory to the operating system.

    Completed steps leave query plans and broadcast buffers behind. Over many short steps these grow
    the JVM heap even if little is still in use, so garbage collection is triggered if the heap has
    grown since the last call. This is a no-op in local mode, where tasks share the driver's heap.
    """
    global _heap_after_release
    if _is_local(spark):
        return
    jvm_runtime = spark._jvm.java.lang.Runtime.getRuntime()
    if jvm_runtime.totalMemory() > _heap_after_release:
        gc.collect()  # The JVM cannot collect query plans while Python still references them.
        jvm_runtime.gc()
    _heap_after_release = jvm_runtime.totalMemory()
    with suppress(Py4JError):  # Not every JVM supports this command.
        _trim_native_memory(spark)


def _trim_native_memory(spark: SparkSession) -> str:
    """Release freed native JVM memory to the OS, like ``jcmd System.trim_native_heap``."""
    jvm = spark._jvm
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # Py4J cannot access the class of ``mbean_server``, so call it through its public interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    return invoke_method.invoke(mbean_server, arguments)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote within this context."""
    with get_shared_folder(spark).temporary("scratch") as folder:
        token = _scratch.set(folder)
        try:
            yield
        finally:
            _scratch.reset(token)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within this context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized table's files are small enough to broadcast."""
    return estimate_size_bytes(table) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized lookup table if it is within the size threshold.

    Intended for low-cardinality join keys, such as table names or topic partitions, which cause
    skewed shuffles. The hint applies even if automatic broadcast joins are disabled.
    """
    return F.broadcast(table) if is_broadcastable(table) else table


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. Unlike ``createDataFrame``, this starts no Python workers."""
    columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    nulls = (
        F.lit(None).cast(col.dataType).alias(col.name, metadata=col.metadata)
        for col in columns
    )
    return spark.range(0).select(*nulls).limit(0)


def collect_metadata(
    rows: DataFrame, description: str, limit: int = MAX_METADATA_ROWS
) -> list[Row]:
    """Collect table, column or partition metadata; raise rather than truncate above ``limit``."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"found more than {limit} {description}")
    return collected


def run_concurrently[T](
    spark: SparkSession, func: Callable[[T], None], items: Iterable[T]
) -> None:
    """Submit Spark jobs for several tables concurrently, so that small jobs don't queue."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    for future in futures:
        future.result()
