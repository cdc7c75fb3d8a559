"""Data quality checks that run on the unfiltered Bronze stream."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType

from orderflow.functions.events import is_item_event
from orderflow.functions.quality import is_valid
from orderflow.operators.lookup import lookup_join
from orderflow.schemas import TIMESTAMP, LONG, PRICE, STRING, build_schema
from orderflow.sources.batch_table import Batch
from orderflow.sources.folder import Folder
from orderflow.sources.versioned import TableSpec, VersionedTables, apply_upsert
from orderflow.streaming.sinks import append_to_folder, for_each_batch, read_once

QUALITY_WINDOW_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    row_count=LONG,
    invalid_rows=LONG,
    invalid_rate=DoubleType(),
    alert=BooleanType(),
)
PRICE_VERDICT_SCHEMA = build_schema(usual_price=PRICE, verdict=STRING)
PRICE_OUTLIER_FACTOR = 5


@dataclass(frozen=True)
class QualityMonitor:
    """Tracks the invalid event rate per arrival-time window and stores one alert per failing window.

    An alert is raised as soon as a window breaches both thresholds, and cleared if later events in the
    window bring the rate back within the limit.
    """

    folder: Folder
    window: str = "6 hours"
    min_invalid_rows: int = 5
    max_invalid_percent: int = 15

    def start(
        self, bronze: DataFrame, arrival_time_column: str, every: str | None = None
    ) -> StreamingQuery:
        row_count = col("row_count")
        invalid_count = col("invalid_rows")
        alert = (invalid_count >= self.min_invalid_rows) & (
            invalid_count * 100 > row_count * self.max_invalid_percent
        )
        windows_df = (
            bronze.withColumn(
                "window_start", F.window(arrival_time_column, self.window)["start"]
            )
            .groupBy("window_start")
            .agg(
                count("*").alias("row_count"),
                count_if(~is_valid()).alias("invalid_rows"),
            )
            .withColumns({"invalid_rate": invalid_count / row_count, "alert": alert})
        )
        return for_each_batch(
            windows_df, self._store, self.folder / "checkpoint", every
        )

    def windows(self) -> DataFrame:
        return self._tables.read("windows")

    def alerts(self) -> DataFrame:
        return self._tables.read("alerts")

    @property
    def _tables(self) -> VersionedTables:
        spec = TableSpec(QUALITY_WINDOW_SCHEMA, key=["window_start"])
        return VersionedTables(self.folder, {"windows": spec, "alerts": spec})

    def _store(self, changes_df: DataFrame, _: Batch) -> None:
        with read_once(changes_df):
            alerts_df = (
                apply_upsert(self.alerts(), changes_df, ["window_start"])
                .filter("alert")
                .hint("rebalance")
            )
            self._tables.commit(
                upsert={"windows": changes_df}, replace={"alerts": alerts_df}
            )


def find_price_outliers(bronze: DataFrame, usual: DataFrame) -> DataFrame:
    """Return item events priced far from the product's baseline price, or whose product has no price history."""
    price = col("unit_price")
    baseline_price = col("usual_price")
    verdict = (
        when(baseline_price.isNull(), "no_history")
        .when(price > baseline_price * PRICE_OUTLIER_FACTOR, "too_high")
        .when(price * PRICE_OUTLIER_FACTOR < baseline_price, "too_low")
    )
    items_df = bronze.filter(is_item_event("product_id") & (price > 0))
    joined_df = lookup_join(
        items_df, usual.drop("count"), ["product_id"], "left", key_counts=usual
    )
    return joined_df.withColumn("verdict", verdict).filter(col("verdict").isNotNull())


def start_price_check(
    bronze: DataFrame,
    usual: DataFrame,
    review: Folder,
    checkpoint: Folder,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends price outliers to ``review``.

    The baseline prices in ``usual`` are read for every micro-batch, so they should be materialized.
    """
    return append_to_folder(
        find_price_outliers(bronze, usual), review, checkpoint, every
    )
