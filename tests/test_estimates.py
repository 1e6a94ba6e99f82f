"""Validate sketch-based estimates against exact results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.comparing import sorted_tuples, run_sql
from tillbook.operators.estimates import find_heavy_hitter_accounts
from tillbook.plans import insights


@pytest.fixture(params=["sample", "tangled"])
def data_dir(request, sample_dir, tangled_dir):
    return sample_dir("sf0.1") if request.param == "sample" else tangled_dir


def test_distinct_customer_estimates_are_within_tolerance_at_every_level(
    spark, data_dir
):
    exact = run_sql("exact_distinct_customers", data_dir).to_pylist()
    result = insights.approx_distinct_customers(spark, data_dir)
    estimates = {
        (level, outlet, month): n for level, outlet, month, n in sorted_tuples(result)
    }
    assert len(estimates) == len(exact)
    for level, outlet, month, count in map(dict.values, exact):
        assert estimates[level, outlet, month] == pytest.approx(count, rel=0.03, abs=1)


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = run_sql("service_waits", data_dir).to_pylist()
    result = insights.approx_service_percentiles(spark, data_dir)
    estimates = {row[:2]: row[2:] for row in sorted_tuples(result)}
    assert len(estimates) == len(exact)
    for outlet, method, service_times in map(dict.values, exact):
        count, *percentiles = estimates[outlet, method]
        assert count == len(service_times)
        for estimate, quantile in zip(percentiles, (0.5, 0.9, 0.99), strict=True):
            low, high = np.quantile(
                service_times,
                [quantile - 0.005, quantile + 0.005],
                method="inverted_cdf",
            )
            assert low <= estimate <= high


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    account_id = (
        when(bucket < 330, "walk-in")
        .when(bucket < 340, "exactly one percent")
        .when(bucket < 344, "regular")
        .otherwise(col("id").cast("string"))
    )
    orders = spark.range(1_200_000).withColumn(
        "customer_id", when(col("id") < 10**6, account_id)
    )
    assert sorted_tuples(find_heavy_hitter_accounts(orders)) == [
        ("exactly one percent", pytest.approx(10_000, abs=1000), 10**6),
        ("walk-in", pytest.approx(330_000, abs=1000), 10**6),
    ]
    assert find_heavy_hitter_accounts(orders.filter("customer_id IS NULL")).isEmpty()
