"""Streaming sinks. Queries use ``every`` as their trigger interval, or an available-now trigger if it is None."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderflow.session import ROCKSDB_STATE_STORE_CONF, default_settings
from orderflow.sources.batch_table import Batch, new_run_id
from orderflow.sources.folder import Folder

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def append_to_folder(
    stream: DataFrame, target: Folder, checkpoint: Folder, every: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet folder using Spark's exactly-once file sink."""
    return _start_query(
        stream.writeStream.format("parquet").option("path", target.uri),
        checkpoint,
        every,
    )


def for_each_batch(
    stream: DataFrame,
    write: Callable[[DataFrame, Batch], None],
    checkpoint: Folder,
    every: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``write``, which must be idempotent."""
    run_id = _get_or_create_run_id(checkpoint)
    session_aqe = checkpoint.spark.conf.get(_AQE_ENABLED_KEY)

    def write_with_aqe(df: DataFrame, batch_id: int) -> None:
        # A stateful query disables AQE in its cloned session, which would produce a small file per state
        # partition and batch. Its operators are already planned, so it is safe to restore AQE for ``write``.
        conf = df.sparkSession.conf
        stream_aqe = conf.get(_AQE_ENABLED_KEY)
        conf.set(_AQE_ENABLED_KEY, session_aqe)
        try:
            write(df, Batch(run_id, batch_id))
        finally:
            conf.set(_AQE_ENABLED_KEY, stream_aqe)

    return _start_query(
        stream.writeStream.outputMode("update").foreachBatch(write_with_aqe),
        checkpoint,
        every,
    )


@contextmanager
def read_once(batch: DataFrame, eagerly: bool = True) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse, so that its source and state are read only once.

    If ``eagerly`` is False, the first action populates the cache and, for a stateful stream, must consume all rows.
    """
    try:
        batch.persist()
        if eagerly:
            batch.count()
        yield batch
    finally:
        batch.unpersist()


def _get_or_create_run_id(checkpoint: Folder) -> str:
    """Return the checkpoint's run ID, creating it if needed. It survives restarts but not a checkpoint reset."""
    run_folder = checkpoint / "run"
    if not run_folder.names():
        (run_folder / new_run_id()).touch()
    return run_folder.names()[0]


def _start_query(
    writer: DataStreamWriter, checkpoint: Folder, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with default_settings(checkpoint.spark, ROCKSDB_STATE_STORE_CONF):
        return writer.option("checkpointLocation", checkpoint.uri).start()
