"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from orderflow.session import default_settings, is_local_mode
from orderflow.sources.folder import Folder

# Shuffle files are no longer needed once a DataFrame is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_materialized_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """A new, empty folder under ``spark.checkpoint.dir``. It is removed when the application ends."""
    return (
        Folder(spark, _get_scratch_root(spark))
        / f"orderflow-{label}-{uuid.uuid4().hex}"
    ).create_temporary()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, allows downstream column pruning, and gives the optimizer an accurate size
    for choosing between broadcast and shuffle joins.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "table")
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.mode("append").parquet(folder.uri)
    materialized_df = spark.read.schema(df.schema).parquet(folder.uri)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def is_materialized(df: DataFrame) -> bool:
    return df in _materialized_folders


def release(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove_temporary()


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"
