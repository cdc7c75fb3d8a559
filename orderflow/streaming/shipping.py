"""Alerts for paid orders that are not shipped on time."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.events import when_event_type
from orderflow.functions.timestamps import HOUR, add_duration
from orderflow.schemas import (
    TIMESTAMP,
    LONG,
    ORDER_SHIPPED,
    PAYMENT_COMPLETED,
    STRING,
    build_schema,
)
from orderflow.sources.folder import Folder
from orderflow.sources.tables import create_local_df
from orderflow.sources.versioned import TableSpec, VersionedTables, apply_upsert
from orderflow.streaming.sinks import for_each_batch, read_once

ALERT_SCHEMA = build_schema(
    order_id=STRING, paid_seen=TIMESTAMP, deadline=TIMESTAMP, shipped_seen=TIMESTAMP
)
_CLOCK_SCHEMA = build_schema(now=LONG)
_TABLE_SPECS = {
    "alerts": TableSpec(ALERT_SCHEMA, key=["order_id"]),
    "waiting": TableSpec(ALERT_SCHEMA),
    "clock": TableSpec(_CLOCK_SCHEMA),
}
_OVERDUE_CONDITION = "shipped_seen IS NULL OR shipped_seen > deadline"


@dataclass(frozen=True)
class OverdueShipments:
    """Maintains one alert per order with no shipment seen by its deadline: the first payment plus ``within``.

    The current time is the feed's latest processing time, since producer clocks are unreliable. Paid orders
    stay in a state table until they ship or pass their deadline, so an order is reported even if it gets no
    further events, and each micro-batch rechecks only those orders. A shipment that arrives after the alert
    updates it, or retracts it if the shipment was on time, so the feed's files may arrive out of order.
    """

    within: timedelta = 72 * HOUR

    def start(
        self, feed: DataFrame, folder: Folder, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on the full feed, including duplicates, because they also advance the clock."""
        tables = VersionedTables(folder, _TABLE_SPECS)
        orders = (
            feed.withColumn(
                "first_seen", when(col("is_new"), col("processing_timestamp"))
            )
            .groupBy("order_id")
            .agg(
                F.min(when_event_type(PAYMENT_COMPLETED, "first_seen")).alias(
                    "paid_seen"
                ),
                F.min(when_event_type(ORDER_SHIPPED, "first_seen")).alias(
                    "shipped_seen"
                ),
                F.max("last_processed").alias("last_processed"),
            )
            .withColumn("deadline", add_duration("paid_seen", self.within))
        )
        return for_each_batch(
            orders,
            lambda df, _: _update_alerts(df, tables),
            folder / "checkpoint",
            every,
        )

    def read(self, folder: Folder) -> DataFrame:
        return (
            VersionedTables(folder, _TABLE_SPECS)
            .read("alerts")
            .filter(_OVERDUE_CONDITION)
        )


def _update_alerts(changed_orders: DataFrame, tables: VersionedTables) -> None:
    with read_once(changed_orders, eagerly=False):
        snapshot = tables.snapshot()
        timestamps = snapshot.read("clock").union(
            changed_orders.select(unix_micros("last_processed"))
        )
        now = timestamps.agg(F.max("now")).first()[0]
        if now is None:
            return
        paid = apply_upsert(
            snapshot.read("waiting"),
            changed_orders.filter("paid_seen IS NOT NULL"),
            ["order_id"],
        )
        at_risk = paid.filter(_OVERDUE_CONDITION)
        is_past_deadline = unix_micros("deadline") < now
        shipped_on_time = paid.filter("shipped_seen <= deadline").filter(
            is_past_deadline
        )
        retractions = shipped_on_time.join(
            snapshot.read("alerts"), "order_id", "left_semi"
        )
        clock = create_local_df(tables.folder.spark, [(now,)], _CLOCK_SCHEMA).coalesce(
            1
        )
        tables.commit(
            upsert={
                "alerts": at_risk.filter(is_past_deadline).unionByName(retractions)
            },
            replace={
                "waiting": at_risk.filter(~is_past_deadline).hint("rebalance"),
                "clock": clock,
            },
            based_on=snapshot,
        )
