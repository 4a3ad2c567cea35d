"""Spark session setup, with helpers for caching, materialising and running actions concurrently."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Concurrent jobs in separate scheduler pools share cores evenly; all other jobs still run FIFO.
    "spark.scheduler.mode": "FAIR",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A job reuses far more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Tables are partitioned by month. With so few partitions, listing on the driver is faster than a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Keep streaming state on executor disk instead of the heap, and checkpoint only each micro-batch's changes.
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # A task holds several off-heap copies of each Arrow batch. Soft limit: a batch includes the row that exceeds it.
    _ARROW_BATCH_BYTES_KEY: str(15 << 18),
}

_CACHED_PLAN_PARTITIONING_KEY = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_CONFIG_LOCK = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Resource sizing is left to ``spark-submit`` or ``conf``."""
    builder = SparkSession.builder.appName("barflow").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_default_batch_size(spark: SparkSession) -> SparkSession:
    """Apply the Arrow batch size of ``build_session`` to an externally created session, unless already set."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SESSION_DEFAULTS[_ARROW_BATCH_BYTES_KEY])
    return spark


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path inside the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may do without that setting, since it alone can use a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="barflow-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared scratch directory and read them back, so the result survives executor loss."""
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    conf = rows.sparkSession.conf
    with _CONFIG_LOCK:
        # By default a cached plan's shuffle partitions are not coalesced, which carries over to tables written from it.
        previous_value = conf.get(_CACHED_PLAN_PARTITIONING_KEY)
        conf.set(_CACHED_PLAN_PARTITIONING_KEY, "true")
        try:
            rows.persist()
        finally:
            conf.set(_CACHED_PLAN_PARTITIONING_KEY, previous_value)
    try:
        # Populate the cache eagerly: AQE plans with its row count, which is stale while another action is filling it.
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], max_workers: int | None = None
) -> list:
    """Run independent Spark actions on up to ``max_workers`` threads and return their results in order.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def with_scheduler_pool(
    spark: SparkSession, pool: str, action: Callable[[], object]
) -> Callable[[], object]:
    """Wrap an action for ``run_concurrently`` so that its jobs run in the given scheduler pool."""

    def run_in_pool() -> object:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", pool)
        return action()

    return run_in_pool
