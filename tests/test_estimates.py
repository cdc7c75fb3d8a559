"""Compare sketch-based estimates with exact results."""

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, md5

from orderflow.analytics.orders import estimate_order_percentiles
from orderflow.operators.bloom import BloomFilter
from orderflow.plans import analytics, audits
from tests.rows import values


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, samples, awkward) -> str:
    return awkward if request.param == "awkward" else str(samples / "sf0.1")


def read_column(data_dir: str, table: str, column: str) -> list:
    return pq.read_table(f"{data_dir}/{table}.parquet", columns=[column])[
        column
    ].to_pylist()


def test_active_customer_estimates_are_within_five_percent(spark, data_dir):
    customers_by_date = defaultdict(list)
    timestamps, customers = (
        read_column(data_dir, "silver_events", column)
        for column in ("event_timestamp", "customer_id")
    )
    for timestamp, customer in zip(timestamps, customers, strict=True):
        if timestamp:
            customers_by_date[timestamp.date()].append(customer)
    estimates = values(analytics.approx_active_customers(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (date, len(rows)) for date, rows in customers_by_date.items()
    )
    for date, _, estimate_1d, estimate_28d in estimates:
        customers_28d = {
            customer
            for lag in range(28)
            for customer in customers_by_date.get(date - timedelta(lag), ())
        }
        assert estimate_1d == pytest.approx(len(set(customers_by_date[date])), rel=0.05)
        assert estimate_28d == pytest.approx(len(customers_28d), rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    estimates = values(analytics.approx_order_value_quantiles(spark, data_dir))
    assert len(estimates) == 14
    for measure, percentile, count, estimate in estimates:
        non_null_values = [
            value
            for value in read_column(data_dir, "order_totals", measure)
            if value is not None
        ]
        assert count == len(non_null_values) and min(
            non_null_values
        ) <= estimate <= max(non_null_values)
        assert (
            sum(value < estimate for value in non_null_values)
            <= (percentile + 0.5) / 100 * count + 1
        )
        assert (
            sum(value <= estimate for value in non_null_values)
            >= (percentile - 0.5) / 100 * count - 1
        )


def test_quantiles_preserve_cents_beyond_double_precision(spark):
    amount_expr = "cast(if(id < 2, id * 2e15, 0) AS decimal(22, 2)) + if(id < 2, 0, 1000000000000000.01) AS total_amount"
    estimates_df = estimate_order_percentiles(
        spark.range(1000).selectExpr(amount_expr, "id AS total_items")
    )
    assert set(values(estimates_df.filter("measure = 'total_amount'"), "estimate")) == {
        Decimal("1000000000000000.01")
    }


def test_seen_event_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    known_ids = set(read_column(data_dir, "silver_events", "event_id"))
    incoming_counts = Counter(
        event_id
        for event_id in read_column(data_dir, "bronze_events", "event_id")
        if event_id is not None
    )
    results = values(audits.approx_seen_event_screen(spark, data_dir))
    flagged_ids = {event_id for event_id, _, maybe_seen in results if maybe_seen}
    assert [row[:2] for row in results] == sorted(incoming_counts.items())
    assert flagged_ids >= known_ids & incoming_counts.keys()
    assert (
        len(flagged_ids - known_ids)
        <= 0.01 * len(incoming_counts.keys() - known_ids) + 3
    )


def test_bloom_filter_is_much_smaller_than_raw_ids(spark, folder):
    BloomFilter(folder).build(
        spark.range(50_000).select(md5(col("id").cast("string")).alias("id")), "id"
    )
    assert folder.size_in_bytes() < 50_000 * 32 / 8
