"""Test approximate queries against exact results, and models against holdout or synthetic data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy
import pytest
from pyspark.sql import functions as F

from tests.support import (
    row_multiset,
    create_df,
    order,
    rows,
    run_sql,
    spend,
    staged_order,
)
from truetally import Warehouse
from truetally.models.anomalies import rank_unusual_orders
from truetally.models.budget import fit_response_curves, recommend_budget
from truetally.models.forecast import forecast_revenue
from truetally.models.missing_revenue import estimate_revenue
from truetally.models.repeat_purchase import score_customers
from truetally.models.segments import segment_customers
from truetally.plans.channel_reports import daily_totals_by_channel_name
from truetally.queries import customers, estimates, orders, quality_report
from truetally.queries.snippets import ORDERS_WITH_CHANNEL
from truetally.schemas import ORDERS, SPEND, STAGING_ORDERS

CUSTOMER_KEY_SQL = "upper(trim(customer_id, ' '))"
JULY = date(2024, 7, 1)


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def sized_dir(sample_root, request) -> str:
    return str(sample_root / request.param)


@pytest.fixture(params=["awkward", "sf0.1"])
def any_dir(sample_root, awkward_dir, request) -> str:
    return (
        awkward_dir if request.param == "awkward" else str(sample_root / request.param)
    )


def query_exact_rows(sql: str, data_dir: str) -> list[tuple]:
    return run_sql(sql, data_dir)[1]


def perturb_future_rows(orders_df, cutoff_date: str):
    """Shuffle the rows, and alter revenue and customer ID on or after the cutoff date."""
    is_future = F.col("order_timestamp") >= cutoff_date
    return orders_df.repartition(5).withColumns(
        {
            "revenue": F.when(is_future, -F.col("revenue")).otherwise(F.col("revenue")),
            "customer_id": F.when(is_future, "NEWCOMER").otherwise(
                F.col("customer_id")
            ),
        }
    )


def test_approx_customer_counts_are_within_five_percent(spark, any_dir):
    expected = query_exact_rows(
        f"SELECT month, channel_name, count(*), count(DISTINCT {CUSTOMER_KEY_SQL}) FROM {ORDERS_WITH_CHANNEL} "
        f"WHERE {CUSTOMER_KEY_SQL} <> '' GROUP BY CUBE (month, channel_name)",
        any_dir,
    )
    actual = rows(customers.approx_channel_customers(spark, any_dir))
    assert len(actual) == len(expected)
    assert {row[:3]: row[3] for row in actual} == pytest.approx(
        {row[:3]: row[3] for row in expected}, rel=0.05, abs=2
    )


def test_approx_frequent_customers_has_no_false_negatives(spark, any_dir):
    sql = f"SELECT {CUSTOMER_KEY_SQL} AS id, count(*) FROM warehouse_orders WHERE id <> '' GROUP BY id"
    counts = Counter(dict(query_exact_rows(sql, any_dir)))
    total = counts.total()
    reported = rows(customers.approx_frequent_customers(spark, any_dir))
    assert {row[0] for row in reported} >= {
        key for key, n in counts.items() if n >= total / 200
    }
    for customer, estimated, total_orders in reported:
        assert total_orders == total
        assert counts[customer] >= total / 400
        assert abs(estimated - counts[customer]) <= total / 1000


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    groups = query_exact_rows(
        f"SELECT month, channel_name, list(revenue ORDER BY revenue) FROM {ORDERS_WITH_CHANNEL} "
        "WHERE revenue IS NOT NULL GROUP BY ALL",
        any_dir,
    )
    actual = defaultdict(list)
    for month, channel, *stats in sorted(
        rows(orders.approx_revenue_quantiles(spark, any_dir))
    ):
        actual[month, channel].append(stats)
    assert len(actual) == len(groups)
    for month, channel, values in groups:
        percentiles, counts, amounts = zip(*actual[month, channel])
        assert (percentiles, set(counts)) == ((1, 25, 50, 75, 95, 99), {len(values)})
        assert list(amounts) == sorted(amounts)
        for percentile, amount in zip(percentiles, amounts):
            min_rank = values.index(amount) + 1
            tolerance = len(values) / 1000 + 1
            max_rank = min_rank + values.count(amount) - 1
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(values)
                <= max_rank + tolerance
            )


def test_forecast_is_competitive_with_trailing_mean_baseline(spark, sized_dir):
    trailing_mean = dict(
        query_exact_rows(
            f"SELECT channel_name, sum(revenue) / 28 FROM {ORDERS_WITH_CHANNEL} "
            "WHERE day BETWEEN '2024-05-06' AND '2024-06-02' GROUP BY ALL",
            sized_dir,
        )
    )
    forecasts = estimates.forecast_daily_revenue(spark, sized_dir).collect()
    actuals = query_exact_rows(
        f"SELECT channel_name, day, sum(revenue) AS total FROM {ORDERS_WITH_CHANNEL} "
        "WHERE day BETWEEN '2024-06-03' AND '2024-06-30' GROUP BY ALL HAVING total <> 0",
        sized_dir,
    )
    assert len(forecasts) == 4 * 28
    assert {row[:3] for row in forecasts if row.actual_revenue} == set(actuals)
    error = sum(
        abs(row.forecast_revenue - float(row.actual_revenue)) for row in forecasts
    )
    baseline_error = sum(
        abs(trailing_mean[row.channel_name] - float(row.actual_revenue))
        for row in forecasts
    )
    assert error <= baseline_error * (0.7 if sized_dir.endswith("sf0.1") else 1.1)


def test_forecast_ignores_future_orders_and_handles_edge_cases(spark, any_dir):
    orders_df, spend_df, channels_df = Warehouse(spark, any_dir).facts()
    original, perturbed = (
        row_multiset(
            forecast_revenue(df, spend_df, channels_df, date(2024, 3, 20)).drop(
                "actual_revenue"
            )
        )
        for df in (orders_df, perturb_future_rows(orders_df, "2024-03-20"))
    )
    assert original == perturbed
    assert len(original) == 28 * channels_df.count()
    assert all(0 <= forecast < math.inf for *_, forecast in original)


def test_revenue_estimates_beat_global_median_baseline(spark, sized_dir):
    [(median, training_count)] = query_exact_rows(
        "SELECT median(revenue::DOUBLE), count(revenue) FROM warehouse_orders "
        "WHERE order_timestamp < '2024-06-01'",
        sized_dir,
    )
    predictions = F.col("estimated_revenue"), median
    mae_exprs = [
        F.avg(F.abs(F.col("revenue") - prediction)) for prediction in predictions
    ]
    mae, baseline_mae = (
        estimates.estimate_missing_revenue(spark, sized_dir).agg(*mae_exprs).first()
    )
    assert mae < baseline_mae * (0.5 if training_count > 20_000 else 0.8)


def test_revenue_estimates_cover_null_and_holdout_rows_without_leakage(
    spark, awkward_dir
):
    orders_df = Warehouse(spark, awkward_dir)["warehouse_orders"]
    original_df, perturbed_df = (
        estimate_revenue(df, datetime(2024, 3, 15))
        for df in (orders_df, perturb_future_rows(orders_df, "2024-03-15"))
    )
    unseen_df = orders_df.where("revenue IS NULL OR order_timestamp >= '2024-03-15'")
    assert row_multiset(original_df.drop("estimated_revenue")) == row_multiset(
        unseen_df
    )
    assert row_multiset(original_df.drop("revenue", "customer_id")) == row_multiset(
        perturbed_df.drop("revenue", "customer_id")
    )
    assert all(math.isfinite(row.estimated_revenue) for row in original_df.collect())


def test_segments_have_correct_rfm_features_and_are_well_separated(spark, sized_dir):
    segment_rows = rows(estimates.customer_segments(spark, sized_dir))
    assert sorted(row[:4] for row in segment_rows) == query_exact_rows(
        f"SELECT {CUSTOMER_KEY_SQL} AS id, DATE '2024-07-01' - max(order_timestamp)::DATE, count(*), "
        "coalesce(sum(revenue), 0) FROM warehouse_orders "
        "WHERE id <> '' AND order_timestamp < '2024-07-01' GROUP BY id ORDER BY id",
        sized_dir,
    )
    assert_well_separated(segment_rows)


def assert_well_separated(segment_rows: list[tuple]) -> None:
    points = numpy.log1p(
        numpy.array([row[1:4] for row in segment_rows], dtype=float).clip(0)
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = numpy.array([row[4] for row in segment_rows])
    centroids = numpy.array(
        [points[labels == label].mean(axis=0) for label in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99


def test_segments_are_robust_to_outlier_customer(spark, sample_root):
    orders_df = Warehouse(spark, str(sample_root / "sf0.001"))["warehouse_orders"]
    is_sampled = F.pmod(F.xxhash64("transaction_id"), F.lit(3)) == 0
    customer_id = F.when(is_sampled, "TRADE").otherwise(F.col("customer_id"))
    for seed in range(3):
        segments_df = segment_customers(
            orders_df.withColumn("customer_id", customer_id), JULY, seed=seed
        )
        assert_well_separated(rows(segments_df))


def test_segments_are_independent_of_row_order(spark, awkward_dir):
    orders_df = Warehouse(spark, awkward_dir)["warehouse_orders"]
    original, perturbed = (
        row_multiset(segment_customers(df, JULY))
        for df in (orders_df, perturb_future_rows(orders_df, "2024-07-01"))
    )
    assert original == perturbed


def test_customers_with_identical_features_share_a_segment(spark):
    orders_df = create_df(spark, ORDERS, [order(customer_id=name) for name in "ABC"])
    assert {row.segment for row in segment_customers(orders_df, JULY).collect()} == {0}


def test_repeat_scores_meet_auc_and_calibration_thresholds(spark, sized_dir):
    scores_df = estimates.repeat_purchase_scores(spark, sized_dir)
    assert sorted(rows(scores_df.drop("score"))) == query_exact_rows(
        f"SELECT {CUSTOMER_KEY_SQL} AS id, count(*) FILTER (order_timestamp < '2024-05-01') AS n, "
        "bool_or(order_timestamp::DATE BETWEEN '2024-05-01' AND '2024-06-29') "
        "FROM warehouse_orders WHERE id <> '' GROUP BY id HAVING n > 0 ORDER BY id",
        sized_dir,
    )
    scores_pdf = scores_df.toPandas()
    is_repeat = scores_pdf.ordered_again
    ranks = scores_pdf.score.rank()
    auc = (ranks[is_repeat].mean() - (is_repeat.sum() + 1) / 2) / (~is_repeat).sum()
    assert auc >= 0.8
    assert scores_pdf.score.mean() == pytest.approx(is_repeat.mean(), abs=0.05)


def test_repeat_scores_ignore_future_orders(spark, any_dir):
    orders_df = Warehouse(spark, any_dir)["warehouse_orders"]
    original, perturbed = (
        row_multiset(score_customers(df, date(2024, 5, 1)).drop("ordered_again"))
        for df in (orders_df, perturb_future_rows(orders_df, "2024-05-01"))
    )
    assert original == perturbed
    assert all(0 <= score <= 1 for *_, score in original)


def test_repeat_scores_default_to_one_half_without_training_data(spark):
    scores_df = score_customers(create_df(spark, ORDERS, [order()]), date(2024, 5, 2))
    assert rows(scores_df) == [("C1", 1, False, 0.5)]


def test_injected_anomalies_rank_first_with_expected_reason(spark):
    rng = random.Random(1)
    prices = {"Mug": 10, "Lamp": 90, "Rug": 200}
    normal_orders = [
        staged_order(
            f"T{number:05}",
            f"C{rng.randrange(100, 999)}",
            f"{rng.randrange(1, 29)}/5/2024 {rng.randrange(9, 18)}:30",
            revenue=f"{prices[product] * rng.uniform(0.9, 1.1):.2f}",
            product=product,
        )
        for number, product in enumerate(rng.choices(list(prices), k=1500))
    ]
    # These anomalies are synthetic. Only the last row violates an explicit data quality rule.
    anomalous_orders = [
        staged_order("T90001", "C100", revenue="150.00"),
        staged_order("T90002", "C100", revenue="(10.00)"),
        staged_order("T90003", "C100", "01/01/1970 10:00"),
        staged_order("T90004", "guest"),
        staged_order("T90005", "C100", channel="Fax"),
    ]
    staging_df = create_df(spark, STAGING_ORDERS, normal_orders + anomalous_orders)
    ranked = (
        rank_unusual_orders(staging_df, datetime(2025, 1, 1))
        .orderBy("anomaly_rank")
        .collect()
    )
    assert [row.anomaly_rank for row in ranked] == list(range(1, 1505))
    assert {row.transaction_id: row.rarest_trait for row in ranked[:4]} == {
        "T90001": "amount_for_product",
        "T90002": "amount_format",
        "T90003": "order_month",
        "T90004": "customer_id_format",
    }


def test_anomaly_ranking_covers_exactly_the_unflagged_orders(spark, awkward_dir):
    ranked = (
        estimates.order_anomaly_scores(spark, awkward_dir)
        .orderBy("anomaly_rank")
        .collect()
    )
    daily_counts = quality_report.order_trust_by_day(spark, awkward_dir).collect()
    assert len(ranked) == sum(day.row_count - day.flagged_rows for day in daily_counts)
    scores = [row.anomaly_score for row in ranked]
    assert scores == sorted(scores, reverse=True)


@pytest.fixture(scope="module")
def planted_curves(spark, channels):
    """Fit response curves to two synthetic channels with similar spend; the first has 20% more lift."""
    rng = random.Random(2)
    order_rows = []
    spend_rows = []
    for channel_id, retention, lift in [(1, 0.3, 60), (2, 0.7, 50)]:
        adstock = 1000.0
        for day in (date(2024, 1, 1) + timedelta(n) for n in range(180)):
            amount = (
                1000 + 600 * math.sin(day.toordinal() / 4.456) + rng.uniform(-300, 300)
            )
            adstock = retention * adstock + (1 - retention) * amount
            revenue = f"{500 + lift * adstock**0.5:.2f}"
            order_rows.append(order(at=day, channel_id=channel_id, revenue=revenue))
            spend_rows.append(
                spend(len(spend_rows), day, channel_id, net=f"{amount:.2f}")
            )
    daily_df = daily_totals_by_channel_name(
        create_df(spark, ORDERS, order_rows),
        create_df(spark, SPEND, spend_rows),
        channels,
    )
    return fit_response_curves(daily_df, date(2025, 1, 1))


def test_response_curves_recover_known_adstock_and_saturation(planted_curves):
    curves = planted_curves.orderBy("channel_name").collect()
    assert [curve.retention for curve in curves] == [0.3, 0.7]
    assert [curve.elasticity for curve in curves] == [0.5, 0.5]
    assert all(0.99 < curve.holdout_gain <= 1.000001 for curve in curves)


def test_budget_is_fully_allocated_to_maximize_revenue(planted_curves):
    allocation_df = recommend_budget(planted_curves, Decimal(61_000)).orderBy(
        "channel_name"
    )
    google, meta = allocation_df.collect()
    assert google.recommended_budget + meta.recommended_budget == Decimal(61_000)
    # With square-root returns, optimal budgets are proportional to the squared lifts (36:25).
    assert float(google.recommended_budget) == pytest.approx(36_000, rel=0.01)
    assert google.marginal_roas == pytest.approx(meta.marginal_roas, rel=0.01)


def generate_two_year_history(spark, extra_orders=(), extra_spend=()):
    """Return one channel's orders and spend up to July 2024, with revenue proportional to spend."""
    daily_spend = {JULY - timedelta(n): 100 + 10 * (n % 11) for n in range(1, 731)}
    order_rows = [
        order(at=day, revenue=3 * amount) for day, amount in daily_spend.items()
    ]
    spend_rows = [
        spend(n, day, net=amount) for n, (day, amount) in enumerate(daily_spend.items())
    ]
    return create_df(spark, ORDERS, [*order_rows, *extra_orders]), create_df(
        spark, SPEND, [*spend_rows, *extra_spend]
    )


def test_order_older_than_a_year_affects_forecast_and_response_curve(spark, channels):
    forecasts, lifts = set(), set()
    for extra_orders in ([], [order(at="2023-02-01", revenue="300.00")]):
        facts = *generate_two_year_history(spark, extra_orders), channels
        forecasts.add(
            forecast_revenue(*facts, JULY).agg(F.sum("forecast_revenue")).first()[0]
        )
        lifts.add(
            round(
                fit_response_curves(daily_totals_by_channel_name(*facts), JULY)
                .first()
                .lift,
                4,
            )
        )
    assert len(lifts) == 2 and max(forecasts) - min(forecasts) > 0.1


def test_forecast_increases_with_planned_spend(spark, channels):
    def forecast_first_day(planned_spend: int) -> float:
        facts = generate_two_year_history(
            spark, extra_spend=[spend(999, JULY, net=planned_spend)]
        )
        forecast_df = forecast_revenue(*facts, channels, JULY, horizon_days=1)
        return forecast_df.where("channel_name = 'Google Ads'").first().forecast_revenue

    assert forecast_first_day(50 * 150) > 1.5 * forecast_first_day(10 * 150)


def test_current_budget_equals_actual_spend_and_covers_all_paid_channels(
    spark, channels
):
    orders_df, spend_df = generate_two_year_history(
        spark, extra_spend=[spend(999, "2024-06-20", net="90000.00")]
    )
    curves_df = fit_response_curves(
        daily_totals_by_channel_name(orders_df, spend_df, channels),
        JULY,
        channels=channels,
    )
    google, meta = recommend_budget(curves_df).orderBy("channel_name").collect()
    actual_spend = (
        spend_df.where("spend_date >= '2024-06-03'").agg(F.sum("net_spend")).first()[0]
    )
    assert (google.current_budget, google.days) == (
        actual_spend,
        730,
    ) and google.r_squared > 0.9
    assert (meta.channel_name, meta.days, meta.recommended_budget) == ("Meta Ads", 0, 0)


def test_response_curve_is_fitted_for_channel_with_weekly_spend(spark, channels):
    orders_df, spend_df = generate_two_year_history(spark)
    daily_df = daily_totals_by_channel_name(
        orders_df, spend_df.where("weekday(spend_date) = 0"), channels
    )
    assert fit_response_curves(daily_df, JULY).first().days == 104
