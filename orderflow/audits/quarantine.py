"""Audits of quarantined events: impact on orders and sampling for review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    sha2,
)

from orderflow.functions.amounts import sum_amounts_or_zero
from orderflow.functions.events import is_item_event, when_event_type
from orderflow.functions.quality import get_failed_rules
from orderflow.layers.silver import filter_new_events
from orderflow.operators.dedup import deduplicate_events
from orderflow.operators.lookup import lookup_join
from orderflow.operators.ordered import top_n_per_group
from orderflow.schemas import ITEM_ADDED


def compute_order_impact(quarantined: DataFrame, silver: DataFrame) -> DataFrame:
    """Report orders with quarantined events that never reached Silver, alongside their accepted event totals."""
    events_with_ids = quarantined.dropna(subset=["event_id", "order_id"])
    unresolved_ids = filter_new_events(
        events_with_ids.select("event_id").distinct(), silver
    )
    unresolved_events = (
        lookup_join(events_with_ids, unresolved_ids, ["event_id"], "left_semi")
        .groupBy("order_id", "event_id")
        .agg(bool_or(is_item_event()).alias("is_item"))
    )
    accepted_events = deduplicate_events(
        silver, "order_id", "event_type", "line_amount"
    )
    return (
        unresolved_events.withColumn("is_stuck", lit(True))
        .unionByName(
            accepted_events.withColumn("is_stuck", lit(False)), allowMissingColumns=True
        )
        .groupBy("order_id")
        .agg(
            count_if("is_stuck").alias("stuck_events"),
            count_if("is_item").alias("stuck_items"),
            count_if(~col("is_stuck")).alias("accepted_events"),
            sum_amounts_or_zero(when_event_type(ITEM_ADDED, "line_amount")).alias(
                "accepted_amount"
            ),
        )
        .filter(col("stuck_events") > 0)
    )


def sample_for_review(quarantined: DataFrame, sample_size: int = 25) -> DataFrame:
    """Sample the ``sample_size`` event ids with the lowest SHA-256 hash per failed rule, with the population size.

    Hash-based sampling is deterministic, and an id stays in the sample until one with a lower hash displaces it.
    """
    violations = (
        quarantined.filter(col("event_id").isNotNull())
        .select(explode(get_failed_rules()).alias("rule_name"), "event_id")
        .distinct()
    )
    counts_by_rule = violations.groupBy("rule_name").agg(count("*").alias("population"))
    sample = top_n_per_group(
        violations, ["rule_name"], [sha2("event_id", 256)], sample_size, "sample_no"
    )
    return sample.join(broadcast(counts_by_rule), "rule_name")
