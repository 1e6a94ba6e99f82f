"""Tests for model quality on held-out orders and for handling of insufficient training data."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, make_dt_interval, when

from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    sorted_tuples,
    run_sql,
)
from tests.rows import NOON, order, create_orders_df
from tillbook.models.anomaly_rules import (
    ALL_ORDERS,
    NO_KNOWN_CAUSE,
    learn_anomaly_rules,
)
from tillbook.models.cancellation import score_cancellation_risk
from tillbook.models.demand import forecast_demand
from tillbook.models.pickup_time import estimate_pickup_times
from tillbook.models.recommendations import recommend_products
from tillbook.models.segments import RFM_METRICS, segment_customers
from tillbook.plans import audits, insights
from tillbook.sources.raw import RawTables

CUTOFF = date(2026, 3, 1)
FEBRUARY = datetime(2026, 2, 27, 9)


def test_pickup_estimates_beat_median_baseline(spark, sample_dir):
    estimates = (
        insights.pickup_time_estimate(spark, sample_dir("sf0.01")).toArrow().to_pandas()
    )
    actual = estimates.actual_seconds
    predicted = estimates.predicted_seconds
    assert estimates.order_id.is_unique and estimates.order_date.min().date() == CUTOFF
    assert (actual - predicted).abs().mean() < 0.65 * (
        actual - actual.median()
    ).abs().mean()
    wait_seconds = (
        estimates.estimated_pickup_time - estimates.order_date
    ).dt.total_seconds()
    assert np.allclose(wait_seconds, predicted, atol=0.001)


def test_cancelled_orders_have_higher_risk_scores(spark, sample_dir):
    scores = (
        insights.cancellation_risk(spark, sample_dir("sf0.1")).toArrow().to_pandas()
    )
    positive_scores = scores.risk[scores.cancelled]
    negative_scores = scores.risk[~scores.cancelled]
    assert scores.risk.between(0, 1).all()
    assert (
        np.greater.outer(positive_scores.to_numpy(), negative_scores.to_numpy()).mean()
        > 0.7
    )


def test_predictions_have_no_target_leakage(spark, tangled_dir):
    orders = RawTables(spark, tangled_dir).orders
    is_holdout = col("order_date").cast("date") >= CUTOFF
    shifted_closed_date = col("closed_date") + make_dt_interval(lit(1))
    holdout_closed_date = when(
        is_holdout & (col("closed_date") >= col("order_date")), shifted_closed_date
    )
    perturbed_orders = orders.withColumns(
        {
            "closed_date": holdout_closed_date.otherwise(col("closed_date")),
            "payment_status": when(is_holdout, "refunded").otherwise(
                col("payment_status")
            ),
        }
    )
    models = {
        "predicted_seconds": estimate_pickup_times,
        "risk": score_cancellation_risk,
    }
    for column, model in models.items():
        predicted = model(orders, CUTOFF).select("order_id", column)
        assert np.isfinite([value for _, value in sorted_tuples(predicted)]).all()
        assert_rows_equal(
            model(perturbed_orders, CUTOFF).select("order_id", column), predicted
        )


def test_no_predictions_without_training_data(spark):
    orders = create_orders_df(spark, order("a", closed_date=NOON))
    assert sorted_tuples(estimate_pickup_times(orders, CUTOFF)) == [
        ("a", NOON, 0, None, None)
    ]
    assert sorted_tuples(score_cancellation_risk(orders, CUTOFF)) == [
        ("a", False, None)
    ]
    assert forecast_demand(orders, CUTOFF).isEmpty()


def test_models_handle_single_training_order(spark):
    training_order = order(
        "past", order_date=FEBRUARY, closed_date=FEBRUARY + timedelta(seconds=90)
    )
    orders = create_orders_df(
        spark, training_order, order("a", None, closed_date=NOON, outlet_id=None)
    )
    assert sorted_tuples(
        estimate_pickup_times(orders, CUTOFF), "predicted_seconds"
    ) == [(pytest.approx(90),)]
    assert sorted_tuples(score_cancellation_risk(orders, CUTOFF), "risk") == [(0,)]
    forecast = forecast_demand(orders, CUTOFF)
    assert (
        sorted_tuples(forecast.select("actual", "baseline", col("forecast") >= 0))
        == [(0, 0.5, True)] * 31
    )


def test_forecast_beats_outlet_mean_baseline(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    result = insights.outlet_demand_forecast(spark, data_dir)
    assert_matches_sql(result.drop("forecast"), "outlet_demand", data_dir)
    demand = result.toArrow().to_pandas()
    errors = {
        name: np.linalg.norm(demand.actual - demand[name])
        for name in ("forecast", "baseline")
    }
    assert errors["forecast"] < 0.85 * errors["baseline"]


def test_segments_have_low_variance_and_are_ordered_by_spend(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    result = insights.customer_segments(spark, data_dir)
    assert_matches_sql(result.drop("segment"), "customer_measures", data_dir)
    customers = result.toArrow().to_pandas()
    features = np.log1p(customers[list(RFM_METRICS)])
    features = (features - features.mean()) / features.std(ddof=0)
    by_segment = features.groupby(customers.segment)
    assert ((features - by_segment.transform("mean")) ** 2).to_numpy().mean() < 0.4
    assert by_segment.spend.mean().is_monotonic_increasing and by_segment.ngroups == 5


def test_segmentation_handles_few_or_identical_customers(spark):
    zero_spend_orders = [
        order("1", -5, customer_id="a"),
        order("2", None, customer_id="b"),
    ]
    two_customer_orders = create_orders_df(spark, *zero_spend_orders)
    assert sorted_tuples(
        segment_customers(two_customer_orders), "spend", "segment"
    ) == [(0, 0), (0, 0)]
    three_customer_orders = create_orders_df(
        spark, *zero_spend_orders, order("3", 900, customer_id="c")
    )
    assert sorted_tuples(segment_customers(three_customer_orders), "segment") == [
        (0,),
        (0,),
        (1,),
    ]


def test_recommendation_hit_rate_beats_popularity_baseline(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    customers = run_sql("purchase_histories", data_dir).to_pylist()
    result = insights.product_recommendations(spark, data_dir).toArrow().to_pandas()
    recommendations = result.groupby("customer_id").sic.agg(set)
    popularity = Counter(code for customer in customers for code in customer["before"])

    hits = Counter()
    assert len(recommendations) == len(customers)
    for customer, training_products, holdout_products in map(dict.values, customers):
        assert len(recommendations[customer].difference(training_products)) == 5
        baseline = [
            code
            for code, _ in popularity.most_common()
            if code not in training_products
        ][:5]
        hits["suggested"] += not recommendations[customer].isdisjoint(holdout_products)
        hits["usual"] += not set(baseline).isdisjoint(holdout_products)
    assert hits["suggested"] > 1.3 * hits["usual"]


def test_small_catalog_yields_fewer_recommendations(spark):
    rows = [
        ("all", "A"),
        ("all", "B"),
        ("all", "C"),
        ("some", "B"),
        ("some", "C"),
        ("one", "C"),
    ]
    purchases = spark.createDataFrame(rows, "customer_id string, sic string")
    assert sorted_tuples(recommend_products(purchases)) == [
        ("one", 1, "B"),
        ("one", 2, "A"),
        ("some", 1, "A"),
    ]
    assert recommend_products(purchases.where("customer_id = 'one'")).isEmpty()


def test_anomaly_rules_find_injected_cause_masked_by_known_cause(spark):
    rows = []
    for i in range(600):
        remainders = {"is taxed": i % 2, "has a bundle": i % 3, "at the mall": i % 5}
        traits = [trait for trait, remainder in remainders.items() if remainder == 0]
        is_taxed = "is taxed" in traits
        rows.append((str(i), traits, is_taxed or i % 15 == 0, not is_taxed))
    orders = spark.createDataFrame(
        rows,
        "RefId string, traits array<string>, anomalous boolean, unexplained boolean",
    )
    rules = learn_anomaly_rules(orders.drop("traits"), orders.select("RefId", "traits"))
    top_rules = {row.population: row for row in rules.where("rule_rank = 1").collect()}
    assert (top_rules[ALL_ORDERS].rule, top_rules[ALL_ORDERS].order_count) == (
        "is taxed",
        300,
    )
    injected_rule = top_rules[NO_KNOWN_CAUSE]
    assert set(injected_rule.rule.split(" and ")) == {"has a bundle", "at the mall"}
    assert (
        injected_rule.anomaly_rate,
        injected_rule.anomaly_share,
        injected_rule.lift,
    ) == (1, 1, 15)


def test_anomaly_rules_cover_all_reported_orders_with_low_error_rate(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    rules = audits.recon_anomaly_patterns(spark, data_dir).toArrow().to_pandas()
    rules = rules[rules.population == ALL_ORDERS]
    report = run_sql("reconciliation_report", data_dir).to_pandas()
    is_anomaly = report.groupby("RefId").Is_Anomaly.any()
    assert (rules.order_count.sum(), rules.anomaly_count.sum()) == (
        len(is_anomaly),
        is_anomaly.sum(),
    )
    misclassified_count = np.minimum(
        rules.anomaly_count, rules.order_count - rules.anomaly_count
    ).sum()
    assert misclassified_count < 0.1 * len(is_anomaly)
