"""Test reports on hand-written rows against manually calculated results."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import create_df, order, rows, spend, staged_order
from truetally import Warehouse
from truetally.plans import (
    alerts,
    channel_reports,
    deliveries,
    double_orders,
    profiling,
    reconciliation,
)
from truetally.schemas import ALERTS, EXPORT_LINES, ORDERS, SPEND, STAGING_ORDERS


def test_daily_roas_avoids_join_fan_out_and_division_by_zero(spark, channels):
    order_rows = [order(revenue="200"), order(revenue="1"), order(revenue=None)]
    order_rows += [
        order(at="2024-05-02"),
        order(at="2024-05-03"),
        order(at="2024-05-04", revenue=None),
    ]
    spend_rows = [spend(1, net="150"), spend(2, campaign="Brand", net="50")]
    spend_rows += [
        spend(3, "2024-05-02", net="0"),
        spend(4, "2024-05-04"),
        spend(5, "2024-05-05"),
    ]
    facts = create_df(spark, ORDERS, order_rows), create_df(spark, SPEND, spend_rows)
    assert rows(channel_reports.daily_roas(*facts, channels).drop("channel_name")) == [
        (date(2024, 5, 1), 201, 200, Decimal("1.01")),
        (date(2024, 5, 2), 10, 0, None),
        (date(2024, 5, 4), None, 9, None),
    ]


def test_dashboard_lists_all_channels_and_includes_unpaid_channels_in_total(
    spark, channels
):
    order_rows = [
        order(revenue="30"),
        order(revenue=None),
        order(channel_id=3),
        order(channel_id=9),
    ]
    spend_rows = [
        spend(1, net="15"),
        spend(2, channel_id=2, net="5"),
        spend(3, channel_id=9),
    ]
    facts = create_df(spark, ORDERS, order_rows), create_df(spark, SPEND, spend_rows)
    assert sorted(rows(channel_reports.channel_dashboard(*facts, channels))) == [
        ("All channels", 3, 40, 20, Decimal("6.67"), 2),
        ("Email", 1, 10, 0, None, None),
        ("Google Ads", 2, 30, 15, Decimal("7.50"), 2),
        ("Meta Ads", 0, 0, 5, None, 0),
        ("Organic", 0, 0, 0, None, None),
    ]


def test_all_reports_agree_on_total_revenue(spark, awkward_dir):
    orders_df, spend_df, channels_df = Warehouse(spark, awkward_dir).facts()
    reports = [
        channel_reports.daily_revenue(orders_df, channels_df),
        channel_reports.monthly_revenue(orders_df, channels_df).toDF(
            "channel", "month", "total_revenue"
        ),
        channel_reports.weekly_report(
            channel_reports.daily_totals_by_channel_name(
                orders_df, spend_df, channels_df
            )
        ),
        channel_reports.channel_roas(orders_df, spend_df, channels_df),
        channel_reports.kpi_totals(orders_df, spend_df, channels_df),
    ]
    assert (
        len({report.agg(F.sum("total_revenue")).first()[0] for report in reports}) == 1
    )


def test_alert_is_confirmed_within_ten_percent_tolerance(spark):
    reported_metrics = [
        ("roas", "2.20"),
        ("ROAS", "2.21"),
        ("CPA", "4.50"),
        ("CTR", "2.00"),
    ]
    alert_rows = [
        (alert_id, date(2024, 5, 1), 1, metric, 0, Decimal(value), Decimal(1))
        for alert_id, (metric, value) in enumerate(reported_metrics)
    ]
    facts = create_df(spark, ORDERS, [order()]), create_df(
        spark, SPEND, [spend(net="5")]
    )
    verified_df = alerts.verify_against_facts(
        create_df(spark, ALERTS, alert_rows), *facts
    ).orderBy("alert_id")
    verdicts = [row.verdict for row in verified_df.collect()]
    assert verdicts == ["confirmed", "contradicted", "confirmed", "unverifiable"]


def test_suspected_duplicate_orders_are_detected_across_midnight(spark, either_plan):
    order_times = {
        "A": "04-30 23:50",
        "B": "05-01 00:00",
        "C": "05-01 00:00",
        "D": "05-01 00:11",
    }
    order_rows = [
        order(transaction_id, at=f"2024-{order_time}")
        for transaction_id, order_time in order_times.items()
    ] * 5
    duplicates_df = double_orders.find_suspected_duplicates(
        create_df(spark, ORDERS, order_rows)
    )
    pairs_df = duplicates_df.select(
        "transaction_id", "previous_transaction_id", "gap_seconds"
    )
    assert sorted(rows(pairs_df)) == [("B", "A", 600), ("C", "B", 0)]


def test_repairable_orders_applies_only_safe_fixes(spark, channels):
    # The invalid values are synthetic.
    staging_rows = [
        staged_order("fixable", "C1", "2024-05-01 09:05:00", "\tgoogle_ads", "$10.00"),
        staged_order("euros", revenue="€10.00"),
        staged_order("typo", channel="Gogle Ads"),
        staged_order("month first", order_timestamp="05/13/2024 09:05"),
        staged_order("disputed", revenue="$1"),
        staged_order("disputed", revenue="$2"),
    ]
    repaired_df = reconciliation.repairable_orders(
        create_df(spark, STAGING_ORDERS, staging_rows), channels
    )
    assert rows(repaired_df) == [
        (*order("fixable"), "bad_timestamp,unknown_channel,bad_revenue")
    ]


def test_transaction_id_gaps_are_detected_per_prefix(spark, either_plan):
    ids = ["T001", "t2", " T2", "T5", "T6", "T8", "U7", "U99999", "T-3", "", None]
    staging_df = create_df(spark, STAGING_ORDERS, list(map(staged_order, ids)))
    gaps = deliveries.transaction_id_gaps(staging_df)
    assert sorted(rows(gaps)) == [
        ("T", 3, 4, 2, "lost_orders"),
        ("T", 7, 7, 1, "lost_orders"),
        ("U", 8, 99_998, 99_991, "lost_orders"),
    ]


def test_arrival_lag_uses_first_arrival_of_resent_order(spark):
    lines = [
        (
            f"{day}.csv",
            line_no,
            "orders",
            datetime(2024, 5, day),
            ",".join(staged_order(transaction_id)),
        )
        for day, line_no, transaction_id in [(2, 2, "T1"), (5, 2, "t1"), (5, 3, "T2")]
    ]
    lags = deliveries.arrival_lag(create_df(spark, EXPORT_LINES, lines))
    assert sorted(rows(lags.select("lag_days", "arrived_share"))) == [
        (1, 0.5),
        (4, 1.0),
    ]


def test_distribution_drift_detects_amounts_in_cents(spark, channels):
    baseline_df = create_df(spark, ORDERS, [order(revenue="10"), order(revenue="25")])
    incoming_df = create_df(spark, ORDERS, [order(revenue="10"), order(revenue="2500")])
    drift_df = deliveries.compute_distribution_drift(
        baseline_df, incoming_df, channels
    ).select("trait", "shifted_share")
    assert dict(rows(drift_df)) == {
        "order_value": 0.5,
        "hour_of_day": 0.0,
        "weekday": 0.0,
    }


def test_spelling_suggestions_consider_all_channels_across_multiple_passes(
    spark, channels, monkeypatch
):
    monkeypatch.setattr(profiling, "_NAMES_PER_PASS", 3)
    spellings = ["google_ads", "Emial", "Orgánic", " ORGANIC", "Fax", None]
    staging_df = create_df(
        spark,
        STAGING_ORDERS,
        [staged_order(channel=spelling) for spelling in spellings],
    )
    suggestions_df = profiling.suggest_channel_spelling(
        {"staging_orders": staging_df}, channels
    )
    assert sorted(
        rows(suggestions_df.select("channel", "distance", "suggested_channel"))
    ) == [
        ("Emial", 2, "Email"),
        ("Fax", 4, None),
        ("Orgánic", 1, "Organic"),
        ("google_ads", 0, "Google Ads"),
    ]
