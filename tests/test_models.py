"""Test model holdout accuracy on the largest sample and output validity on edge-case data."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from orderflow.models import recommendations
from orderflow.models.anomalies import compute_anomaly_scores
from orderflow.models.delivery_time import delivery_predictions
from orderflow.models.demand import demand_forecast
from orderflow.models.fitting import fit_ridge_regression, fit_logistic_regression
from orderflow.models.payment_risk import payment_risks
from orderflow.models.recommendations import mine_association_rules, recommend_products
from orderflow.models.repeat_purchase import repeat_purchase_probabilities
from orderflow.plans import models
from orderflow.schemas import (
    ITEM_ADDED,
    ORDER_CREATED,
    ORDER_DELIVERED,
    ORDER_SHIPPED,
    PAYMENT_COMPLETED,
    SILVER_SCHEMA,
)
from orderflow.sources.tables import read_table
from tests.rows import silver_event, table, values


class SilverReference:
    """The silver table loaded into pandas to compute expected results and baselines by brute force."""

    def __init__(self, data_dir: str, is_realistic: bool):
        self.data_dir = data_dir
        self.is_realistic = is_realistic
        self.rows = pd.read_parquet(f"{data_dir}/silver_events.parquet").sort_values(
            "processing_timestamp"
        )

    def cutoff(self, days: int) -> pd.Timestamp:
        return self.rows.processing_timestamp.max() - timedelta(days)

    def events(self, event_type: str) -> pd.DataFrame:
        deduplicated = self.rows.drop_duplicates("event_id")
        return deduplicated[deduplicated.event_type == event_type]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def history(request, samples, awkward) -> SilverReference:
    return (
        SilverReference(awkward, False)
        if request.param == "awkward"
        else SilverReference(str(samples / "sf0.1"), True)
    )


def run(plan, spark, history: SilverReference, *index_columns: str) -> pd.DataFrame:
    return (
        plan(spark, history.data_dir)
        .toArrow()
        .to_pandas()
        .set_index(list(index_columns))
        .sort_index()
    )


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_repeat_purchase(spark, history):
    result = run(models.repeat_purchase_model, spark, history, "customer_id")
    orders = history.events(ORDER_CREATED)
    is_past = orders.processing_timestamp <= history.cutoff(21)
    assert (
        result.past_orders.to_dict()
        == orders[is_past].customer_id.value_counts().to_dict()
    )
    assert list(result.reordered) == list(
        result.index.isin(orders[~is_past].customer_id)
    )
    assert result.probability.between(0, 1).all()
    if history.is_realistic:
        assert compute_roc_auc(result.probability, result.reordered) >= 0.70
        assert result.probability.mean() == pytest.approx(
            result.reordered.mean(), abs=0.1
        )


def test_payment_risk(spark, history):
    result = run(models.payment_risk_model, spark, history, "order_id")
    created_at = (
        history.events(ORDER_CREATED).groupby("order_id").processing_timestamp.min()
    )
    assert list(result.index) == list(
        created_at[
            created_at.between(history.cutoff(28), history.cutoff(7), "right")
        ].index
    )
    assert list(result.unpaid) == list(
        ~result.index.isin(history.events(PAYMENT_COMPLETED).order_id)
    )
    assert result.risk.between(0, 1).all()
    if history.is_realistic:
        assert compute_roc_auc(result.risk, result.unpaid) >= 0.62


def test_delivery_time(spark, history):
    result = run(models.delivery_time_model, spark, history, "order_id")
    stages = {"paid": PAYMENT_COMPLETED, "delivered": ORDER_DELIVERED}
    orders = pd.DataFrame(
        {
            name: history.events(stage).groupby("order_id").event_timestamp.min()
            for name, stage in stages.items()
        }
    )
    orders["hours"] = (orders.delivered - orders.paid) / timedelta(hours=1)
    orders = orders[orders.hours.between(0, 720, "right")]
    assert result.actual_hours.to_dict() == pytest.approx(
        orders[orders.paid > history.cutoff(28)].hours.to_dict()
    )
    assert (result.predicted_hours > 0).all()
    if history.is_realistic:
        baseline_hours = orders[orders.delivered <= history.cutoff(28)].hours.median()
        mae = (result.predicted_hours - result.actual_hours).abs().mean()
        assert mae <= 0.85 * (baseline_hours - result.actual_hours).abs().mean()


def test_demand_forecast(spark, history):
    result = run(
        models.product_demand_forecast, spark, history, "product_id", "day_ahead"
    )
    items = history.events(ITEM_ADDED).dropna(subset="product_id")
    days_ahead = -((history.cutoff(7) - items.processing_timestamp) // timedelta(1))
    counts = items.groupby(["product_id", days_ahead]).size().to_dict()
    expected_keys = [
        (product, day)
        for product in sorted(set(items[days_ahead <= 0].product_id))
        for day in range(1, 8)
    ]
    assert list(result.actual_events.items()) == [
        (key, counts.get(key, 0)) for key in expected_keys
    ]
    assert (result.forecast_events >= 0).all()
    if history.is_realistic:
        prior_week_baseline = [
            counts.get((product, day - 7), 0) for product, day in expected_keys
        ]
        squared_error = ((result.forecast_events - result.actual_events) ** 2).sum()
        assert (
            squared_error
            <= 0.75 * ((prior_week_baseline - result.actual_events) ** 2).sum()
        )


def test_recommendations(spark, history):
    result = run(
        models.product_recommendations, spark, history, "customer_id", "rec_rank"
    )
    items = history.rows[history.rows.event_type == ITEM_ADDED].dropna(
        subset="product_id"
    )
    is_past = items.processing_timestamp <= history.cutoff(14)
    past_purchases, holdout_purchases = (
        items[mask].groupby("customer_id").product_id.agg(set)
        for mask in (is_past, ~is_past)
    )
    buyer_counts = items[is_past].groupby("product_id").customer_id.nunique()
    popular = list(buyer_counts.sort_values(ascending=False, kind="stable").index)
    hits = baseline_hits = 0
    for customer, products in past_purchases.items():
        eligible = [product for product in popular if product not in products]
        recommended = result.product_id.get(customer, pd.Series())
        assert list(recommended.index) == list(range(1, len(eligible[:10]) + 1))
        assert recommended.is_unique and set(recommended) <= set(eligible)
        hits += not holdout_purchases.get(customer, set()).isdisjoint(recommended)
        baseline_hits += not holdout_purchases.get(customer, set()).isdisjoint(
            eligible[:10]
        )
    if history.is_realistic:
        assert hits >= 1.25 * baseline_hits


def test_association_rules_with_tied_weights_are_not_pruned(spark):
    basket_items = spark.range(202).selectExpr(
        "id AS basket", "explode(array('hub', 'p' || id % 101)) AS item"
    )
    assert values(
        mine_association_rules(basket_items).where("product_id = 'hub'"), "weight"
    ) == pytest.approx([1 / 101] * 101)


def build_silver_from_baskets(spark, baskets: list[tuple]):
    """Build a silver DataFrame with one order per (customer, products) basket."""
    items = (
        silver_event(
            f"{order}-{product}",
            order_id=str(order),
            customer_id=customer,
            product_id=product,
        )
        for order, (customer, products) in enumerate(baskets)
        for product in products
    )
    return table(spark, SILVER_SCHEMA, *items)


def brute_force_recommendations(baskets: list[tuple], list_size: int) -> list[tuple]:
    purchases = defaultdict(Counter)
    cooccurrences = defaultdict(dict)
    recommended = []
    for customer, products in baskets:
        purchases[customer].update(products)
    supports = Counter(
        pair for _, products in baskets for pair in permutations(products, 2)
    )
    for (product, consequent), support in supports.items():
        if support >= 2:
            cooccurrences[product][consequent] = support
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for customer, products in purchases.items():
        scores, popularity_cutoff = Counter(), len(products) + list_size
        for product, purchase_count in products.items():
            total_support = sum(cooccurrences[product].values())
            for consequent, support in cooccurrences[product].items():
                contribution = Decimal(
                    str(math.sqrt(purchase_count) * (support / total_support))
                )
                scores[consequent] += contribution.quantize(
                    Decimal("1e-9"), ROUND_HALF_UP
                )
        candidates = [
            (-scores[item], min(index, popularity_cutoff), item)
            for index, item in enumerate(popular)
            if item not in products
        ]
        recommended += [
            (customer, rank, item)
            for rank, (*_, item) in enumerate(sorted(candidates)[:list_size], 1)
        ]
    return recommended


def test_recommendation_join_size_scales_linearly_for_hot_product(spark, monkeypatch):
    def join_spy(*args, original_join=recommendations.join_many_to_many):
        joined = original_join(*args)
        join_row_counts[buyer_count] += joined.count()
        return joined

    join_row_counts = Counter()
    monkeypatch.setattr(recommendations, "join_many_to_many", join_spy)
    for buyer_count in (100, 400):
        baskets = [(f"c{i}", ["hub", f"rare{i}"]) for i in range(buyer_count)] * 2
        baskets += [
            (f"fan{i}", ["hub", f"usual{i}"]) for i in range(12) for _ in range(5 + i)
        ]
        recommended = recommend_products(
            build_silver_from_baskets(spark, baskets), held_out=timedelta()
        )
        assert Counter(values(recommended)) == Counter(
            brute_force_recommendations(baskets, 10)
        )
    assert 0 < join_row_counts[400] <= 4 * join_row_counts[100]


def test_combined_weak_rules_outrank_single_strong_rule(spark):
    baskets = [("buyer", [antecedent]) for antecedent in "abc"]
    baskets += [
        (antecedent, [antecedent, f"{antecedent}{i}"])
        for antecedent in "abc"
        for i in range(20)
    ] * 3
    baskets += [(antecedent, [antecedent, "shared"]) for antecedent in "abc"] * 2
    recommended = recommend_products(
        build_silver_from_baskets(spark, baskets), list_size=1, held_out=timedelta()
    )
    assert values(recommended.where("customer_id = 'buyer'"), "product_id") == [
        "shared"
    ]


def test_recommendations_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(recommendations, "_PURCHASES_PER_LANE", 8)
    rng = random.Random(7)
    product_weights = {f"p{i}": 1 / i for i in range(1, 90)}
    customers = [None, *["guest"] * 30, *(f"c{i}" for i in range(300))]
    baskets = [
        (
            rng.choice(customers),
            set(
                rng.choices(
                    list(product_weights), product_weights.values(), k=rng.randint(1, 4)
                )
            ),
        )
        for _ in range(900)
    ]
    baskets += [("collector", [product]) for product in product_weights]
    recommended = recommend_products(
        build_silver_from_baskets(spark, baskets), list_size=3, held_out=timedelta()
    )
    assert Counter(values(recommended)) == Counter(
        brute_force_recommendations(baskets, 3)
    )


@pytest.mark.parametrize("count", [1, 2, 29])
def test_regressions_fit_small_training_sets(spark, count):
    examples, x = spark.range(count), col("id")
    probability = fit_logistic_regression(examples, [x], x >= count / 2)
    mean = fit_ridge_regression(examples, [x], 2 * x + 1, default=0)
    _, probabilities, means = zip(
        *values(examples.select(x, probability.alias("chance"), mean.alias("mean"))),
        strict=True,
    )
    assert means == pytest.approx(range(1, 2 * count, 2), abs=0.1)
    assert count == 1 or probabilities[0] < 0.5 < probabilities[-1]


def test_segments(spark, history):
    result = run(models.customer_segments, spark, history, "customer_id")
    totals = pd.read_parquet(f"{history.data_dir}/order_totals.parquet").dropna()
    positive_totals = totals[(totals.total_items > 0) & (totals.total_amount > 0)]
    assert (
        result.total_amount.to_dict()
        == positive_totals.groupby("customer_id").total_amount.sum().to_dict()
    )
    assert set(result.segment) <= set(range(5))
    orders, items, amount = (
        result[name].astype(float)
        for name in ("order_count", "total_items", "total_amount")
    )
    features = np.log(
        pd.concat([orders, items / orders, amount / items], axis="columns")
    )
    scaled = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    residuals = scaled - scaled.groupby(result.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.5 * (scaled**2).to_numpy().sum()


@pytest.mark.parametrize(
    ("model", "held_out_days", "hidden_type", "prediction"),
    [
        (
            repeat_purchase_probabilities,
            21,
            ORDER_CREATED,
            ["customer_id", "probability"],
        ),
        (payment_risks, 28, PAYMENT_COMPLETED, ["order_id", "risk"]),
        (delivery_predictions, 28, ORDER_SHIPPED, ["order_id", "predicted_hours"]),
        (
            demand_forecast,
            7,
            ITEM_ADDED,
            ["product_id", "day_ahead", "forecast_events"],
        ),
    ],
)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, samples, model, held_out_days, hidden_type, prediction
):
    history = SilverReference(str(samples / "sf0.01"), True)
    silver = read_table(spark, history.data_dir, "silver_events")
    time_column = (
        "event_timestamp" if hidden_type == ORDER_SHIPPED else "processing_timestamp"
    )
    is_outcome = (col("event_type") == hidden_type) & (
        col(time_column) > history.cutoff(held_out_days).to_pydatetime()
    )
    masked = silver.withColumn(
        "event_type", when(is_outcome, "hidden").otherwise(col("event_type"))
    )
    unmasked_predictions, masked_predictions = (
        [row[-1] for row in values(model(df), *prediction)] for df in (silver, masked)
    )
    assert masked_predictions == pytest.approx(unmasked_predictions, abs=1e-4)


def test_injected_anomalies_rank_first_with_expected_reason(spark):
    normal = [
        silver_event(f"e{i}", order_id=f"o{i}", quantity=2 + i % 2) for i in range(200)
    ]
    anomalies = [
        silver_event("bulk", order_id="bulk", quantity=2_000_000_000),
        silver_event("dear", order_id="dear", unit_price=425),
        silver_event("broken", order_id="broken", quantity=None),
    ]
    ranked = compute_anomaly_scores(table(spark, SILVER_SCHEMA, *normal, *anomalies))
    assert values(ranked, "anomaly_rank") == list(range(1, 203))
    assert values(ranked.where("anomaly_rank <= 2"), "order_id", "main_reason") == [
        ("bulk", "largest_quantity"),
        ("dear", "price_off_usual"),
    ]


def test_anomaly_scores_decrease_with_rank(spark, history):
    result = run(models.order_anomaly_scores, spark, history, "anomaly_rank")
    assert result.order_id.is_unique and np.isfinite(result.anomaly_score).all()
    assert result.anomaly_score.is_monotonic_decreasing
