"""SparkSession utilities. Library functions use the caller's session; only the CLI creates one."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Streaming state grows with the number of events and orders, so store it on disk rather than on the JVM heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(job_name: str) -> SparkSession:
    """Get or create a SparkSession for a job. Master, connectors and credentials come from ``spark-submit``."""
    spark = SparkSession.builder.appName(f"orderflow-{job_name}").getOrCreate()
    if (
        is_local_mode(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is exact only for a stored table and far too high after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the Spark config, skipping keys that are already set."""
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in defaults:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], None]]
) -> None:
    """Run independent Spark actions concurrently. Wait for all of them to finish before raising any failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
