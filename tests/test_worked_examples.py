"""Report tests on small datasets with hand-calculated results, including boundary cases."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import order, rows, spend, staged_order, staged_spend, write_tables
from truetally.queries import catalog

CHANNELS = [(1, "Google Ads"), (2, "Meta Ads"), (3, "Email"), (4, "Organic")]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query: str, **tables: list[tuple]) -> list[tuple]:
        folder = write_tables(tmp_path / query, {"channels": CHANNELS, **tables})
        return sorted(
            rows(catalog()[query](spark, folder)), key=lambda row: list(map(str, row))
        )

    return run_query


def test_change_of_exactly_25_percent_raises_alert(run):
    amounts = {(1, 1): "400", (1, 8): "300", (2, 1): "400", (2, 8): "301"}
    orders = [
        order(at=date(2024, 5, d), channel_id=c, revenue=x)
        for (c, d), x in amounts.items()
    ]
    costs = [
        spend(n, date(2024, 5, day), c, net="100") for n, (c, day) in enumerate(amounts)
    ]
    actual = run(
        "derive_performance_alerts", warehouse_orders=orders, warehouse_spend=costs
    )
    assert actual == [(date(2024, 5, 8), "Google Ads", "ROAS", 3, 4)]


def test_rolling_windows_count_calendar_days(run):
    amounts = {1: "1000", 2: "100", 22: "10", 23: "1", 30: "5000"}
    orders = [
        order(at=date(2024, 5, day), revenue=amount) for day, amount in amounts.items()
    ]
    costs = [spend(on="2024-05-29", net="8")]
    assert run(
        "rolling_channel_roas", warehouse_orders=orders, warehouse_spend=costs
    ) == [
        (
            date(2024, 5, 29),
            "Google Ads",
            1,
            8,
            Decimal("0.13"),
            111,
            8,
            Decimal("13.88"),
        )
    ]


CUSTOMER_ORDERS = [
    order(customer_id="a", at="2024-04-30 23:59", channel_id=2),
    order(customer_id=" A", at="2024-04-30 23:59", channel_id=1),
    order(customer_id="A", at="2024-06-01", channel_id=3, revenue="5"),
    order(customer_id="B", at="2024-04-02", revenue=None),
    order(customer_id="B", at="2024-01-01", channel_id=9),
    order(customer_id=" "),
]


def test_new_customer_is_attributed_once_to_first_channel(run):
    costs = [spend(1, "2024-04-01", net="0.05"), spend(2, "2024-05-01")]
    assert run(
        "new_customer_cost", warehouse_orders=CUSTOMER_ORDERS, warehouse_spend=costs
    ) == [
        ("2024-04", "Google Ads", 2, Decimal("0.05"), Decimal("0.03")),
        ("2024-05", "Google Ads", 0, 9, None),
    ]


def test_cohort_revenue_includes_orders_from_any_channel(run):
    assert run("acquisition_cohort_revenue", warehouse_orders=CUSTOMER_ORDERS) == [
        ("2024-04", "Google Ads", 0, 2, 2, 20, 20),
        ("2024-04", "Google Ads", 2, 2, 1, 5, 25),
    ]


def test_exactly_three_times_baseline_is_not_a_spike(run):
    campaigns = {"Exact": (7, "30.00"), "Above": (7, "30.01"), "Young": (6, "99.00")}
    costs = [
        spend(0, date(2024, 5, day + 1), campaign=name, net=amount)
        for name, (baseline_days, last_amount) in campaigns.items()
        for day, amount in enumerate(["10.00"] * baseline_days + [last_amount])
    ]
    assert run("campaign_spend_spikes", warehouse_spend=costs) == [
        (1, "above", date(2024, 5, 8), Decimal("30.01"), 7, 10.0)
    ]


def test_quality_log_trend_compares_with_previous_logged_day(run):
    issue_key = "staging_orders", "null_revenue"
    entries = [("T1", 1), ("t1", 1), (" T1", 1), (None, 1), ("T2", 9), ("T3", None)]
    log = [
        (0, *issue_key, txn_id, "", day and datetime(2024, 5, day))
        for txn_id, day in entries
    ]
    assert run("quality_log_trend", data_quality_log=log) == [
        (date(2024, 5, 1), *issue_key, 4, 2, None, None),
        (date(2024, 5, 9), *issue_key, 1, 1, date(2024, 5, 1), -3),
    ]


def test_revenue_bridge_accounts_for_each_staged_order(run):
    staged = [staged_order()] * 3 + [staged_order("T2", revenue="")]
    staged += [staged_order("T3", revenue="$5"), staged_order("T4", channel="Fax")]
    assert run("revenue_bridge", staging_orders=staged) == [
        ("Google Ads", "dropped_copy", 2, 0, 20),
        ("Google Ads", "loaded", 2, 1, 10),
        ("Google Ads", "rejected", 1, 1, 0),
        ("Unknown", "rejected", 1, 0, 10),
    ]


def test_spend_bridge_accounts_for_each_staged_spend_row(run):
    staged = [staged_spend(channel="google_ads")] * 2 + [staged_spend(channel="Email")]
    assert run(
        "spend_bridge", staging_spend=[*staged, staged_spend(net_spend="-1")]
    ) == [
        ("Email", "rejected", 1, 0, 9),
        ("Google Ads", "dropped_copy", 1, 0, 9),
        ("Google Ads", "loaded", 1, 0, 9),
        ("Google Ads", "rejected", 1, 0, -1),
    ]


def test_arrival_lag_counts_every_distinct_order(run):
    texts = ["T1,C,1/5/2024 9:05,Email,1,Mug"] * 2 + ["T2,C,soon,Email,2,Mug"]
    texts.append("T3,C,3/5/2024 0:00,Fax,4,Mug")
    lines = [
        ("a.csv", n, "orders", datetime(2024, 5, 3), text)
        for n, text in enumerate(texts, 2)
    ]
    assert run("order_arrival_lag", export_lines=lines) == [
        ("Email", 2, 1, 1, 0.5),
        ("Email", None, 1, 2, None),
        ("Unknown", 0, 1, 4, 1.0),
    ]


def test_channel_ids_with_same_name_are_aggregated_together(run):
    orders = [order(), order(channel_id=5)]
    facts = {"warehouse_orders": orders, "warehouse_spend": [spend(net="8")]}
    actual = run(
        "channel_roas", channels=[(1, "Google Ads"), (5, "Google Ads")], **facts
    )
    assert actual == [("Google Ads", 20, 8, Decimal("2.50"))]
