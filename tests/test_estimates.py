"""Test approximate and nondeterministic queries against exact results, held-out outcomes and invariants."""

import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from smeltery.plans import (
    cleaning_sql,
    customers,
    customers_sql,
    ingestion,
    ingestion_sql,
    sales,
    streams,
    upkeep,
)
from smeltery.plans.extract import Extract
from smeltery.retail import customer_models
from tests.support import (
    assert_rows_equal,
    run_duckdb_query,
    make_df,
    collect_tuples,
    parse_utc,
)


@pytest.fixture(scope="module", params=["awkward", "large shop"])
def data_dir(request, extracts):
    return str(extracts[request.param])


@pytest.fixture(scope="module")
def segments(data_dir):
    return (
        run_duckdb_query(customers_sql.CUSTOMER_SEGMENTS, data_dir)
        .to_pandas()
        .set_index("customer_id")
        .sort_index()
    )


def index_by_customer(df):
    return df.toArrow().to_pandas().set_index("customer_id").sort_index()


def assert_rows_approx_equal(estimated, exact):
    """Assert that rows match, with a tolerance on the last column of 5% or 2, whichever is larger."""
    estimates, exact_values = (
        {row[:-1]: row[-1] for row in collect_tuples(rows)}
        for rows in (estimated, exact)
    )
    assert estimates.keys() == exact_values.keys()
    assert all(
        abs(estimates[key] - expected) <= max(0.05 * expected, 2)
        for key, expected in exact_values.items()
    )


def test_approx_active_customers_are_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT grain, date_trunc(grain, order_date)::DATE, label, count(*), count(DISTINCT customer_id)
        FROM ({cleaning_sql.SILVER_ORDERS}),
            unnest(['day', 'month', 'quarter']) grains (grain), unnest([channel_group, 'ALL']) labels (label)
        GROUP BY ALL"""
    assert_rows_approx_equal(
        sales.approx_active_customers(spark, data_dir),
        run_duckdb_query(exact_sql, data_dir),
    )


def test_streaming_approx_users_are_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT event_time::DATE, event_type, device_type, count(*), count(DISTINCT user_id)
        FROM ({cleaning_sql.VALID_EVENTS}) GROUP BY ALL"""
    assert_rows_approx_equal(
        streams.stream_approx_users(spark, data_dir),
        run_duckdb_query(exact_sql, data_dir),
    )


def test_approx_rfm_scores_track_exact_quintiles(spark, data_dir, segments):
    scored = index_by_customer(customers.approx_rfm_scores(spark, data_dir))
    metric_columns = ["last_order_date", "frequency", "monetary", "recency_days"]
    assert scored[metric_columns].equals(segments[metric_columns])
    ranking_metrics = {
        "r_score": -scored.recency_days,
        "f_score": scored.frequency,
        "m_score": scored.monetary,
    }
    for score_column, metric in ranking_metrics.items():
        score = scored[score_column]
        assert score.groupby(metric).nunique().max() == 1
        assert score.groupby(metric).first().is_monotonic_increasing
        assert (
            (metric.rank(method="min") - 1) / len(metric) <= score / 5 + 0.001
        ).all()
        assert (
            metric.rank(method="max") / len(metric) >= (score - 1) / 5 - 0.001
        ).all()


def test_clusters_converge_with_inertia_no_worse_than_rfm_segments(
    spark, data_dir, segments
):
    clustered = index_by_customer(customers.customer_clusters(spark, data_dir))
    assert clustered.index.equals(segments.index)
    features = np.column_stack(
        [segments.recency_days, np.log(segments.frequency), np.log1p(segments.monetary)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(labels):
        unique_labels, assignments = np.unique(labels, return_inverse=True)
        centroid_distances = np.column_stack(
            [
                ((features - features[labels == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in unique_labels
            ]
        )
        return centroid_distances[
            np.arange(len(features)), assignments
        ], centroid_distances.min(axis=1)

    assigned_distances, nearest_distances = compute_squared_distances(
        clustered.cluster_id.to_numpy()
    )
    assert set(clustered.cluster_id) == set(range(5))
    assert (assigned_distances <= nearest_distances).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= compute_squared_distances(segments.customer_segment.to_numpy())[0].sum()
    )


@pytest.fixture(scope="module", params=["habits", "large shop"])
def purchases(request, spark, extracts):
    """Return Silver orders from an extract, or synthetic orders with a purchase rate and churn day per customer."""
    if request.param in extracts:
        return Extract(spark, str(extracts[request.param])).sales()
    rng = random.Random(6)
    year_start = parse_utc("2025-01-01")
    rows = [("", year_start, True)] * 500 + [
        ("unfulfilled", year_start, None),
        ("new", customers.NEW_YEAR, True),
    ]
    for customer_id in range(1500):
        purchase_rate, churn_day = rng.choice([0.003, 0.01, 0.04]), rng.randrange(900)
        purchase_days = [
            day for day in range(min(churn_day, 460)) if rng.random() < purchase_rate
        ]
        rows += [
            (str(customer_id), year_start + timedelta(day), True)
            for day in purchase_days
        ]
    return make_df(
        spark, "customer_id string, order_date timestamp, is_fulfilled boolean", rows
    )


@pytest.fixture(scope="module")
def forecast(purchases):
    return index_by_customer(
        customer_models.repeat_purchase_model(purchases, customers.NEW_YEAR)
    )


def test_forecast_matches_or_beats_baselines_on_holdout(forecast):
    labels = forecast.bought_again

    def compute_auc(score):
        return (score.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()

    assert (
        forecast.repeat_probability.between(0, 1).all()
        and (forecast.frequency > 0).all()
    )
    assert compute_auc(forecast.repeat_probability) >= compute_auc(
        -forecast.recency_days
    )
    assert ((forecast.repeat_probability - labels) ** 2).mean() <= labels.var(ddof=0)


def test_future_orders_do_not_leak_into_forecast(purchases, forecast):
    history_df = purchases.where(F.col("order_date") < customers.NEW_YEAR)
    history_only_forecast = index_by_customer(
        customer_models.repeat_purchase_model(history_df, customers.NEW_YEAR)
    )
    assert not history_only_forecast.bought_again.any()
    assert np.allclose(
        history_only_forecast.repeat_probability,
        forecast.repeat_probability,
        rtol=0,
        atol=2e-6,
    )


def test_clustered_files_contain_all_orders_and_overlap_by_at_most_one_day(
    spark, data_dir
):
    rows = collect_tuples(upkeep.cluster_orders_table(spark, data_dir))
    expected_sql = f"SELECT order_id, order_date, channel_group, total_amount FROM ({cleaning_sql.SILVER_ORDERS})"
    assert_rows_equal(
        [row[:4] for row in rows], run_duckdb_query(expected_sql, data_dir)
    )
    dates_by_group_file = {}
    for _, order_date, group, _, file in rows:
        dates_by_group_file.setdefault((group, file), []).append(order_date.date())
    date_ranges = sorted(
        (group, min(dates), max(dates))
        for (group, _), dates in dates_by_group_file.items()
    )
    assert (
        len({file for _, file in dates_by_group_file})
        == spark.sparkContext.defaultParallelism
    )
    assert all(
        group != next_group or end <= next_start
        for (group, _, end), (next_group, next_start, _) in pairwise(date_ranges)
    )


def test_preview_returns_ten_source_rows(spark, data_dir):
    preview = Counter(collect_tuples(ingestion.preview_order_files(spark, data_dir)))
    source_rows = Counter(
        row[:15]
        for row in collect_tuples(run_duckdb_query(ingestion_sql.ORDER_CELLS, data_dir))
    )
    assert preview.total() == 10 and preview <= source_rows
