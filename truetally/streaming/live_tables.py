"""Registry mapping each live table to its streaming query and source tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from truetally.sources.warehouse import Warehouse
from truetally.streaming import bursts, orders, quality, reports
from truetally.streaming.runner import room_for


class LiveTable(NamedTuple):
    """A query's start function and its leading arguments: streaming inputs, then static tables."""

    start: Callable[..., StreamingQuery]
    streams: tuple[str, ...]
    at_rest: tuple[str, ...] = ()


LIVE_TABLES = {
    "live_orders": LiveTable(
        orders.start_order_load, ("staging_orders",), ("channels",)
    ),
    "live_quality_log": LiveTable(
        quality.start_quality_log, ("staging_orders", "staging_spend")
    ),
    "live_issue_counts": LiveTable(quality.start_issue_counts, ("staging_orders",)),
    "live_daily_revenue": LiveTable(
        reports.start_daily_revenue, ("warehouse_orders",), ("channels",)
    ),
    "live_daily_roas": LiveTable(
        reports.start_daily_roas, ("warehouse_orders", "warehouse_spend"), ("channels",)
    ),
    "live_alert_context": LiveTable(
        reports.start_alert_context,
        ("warehouse_alerts",),
        ("warehouse_orders", "channels"),
    ),
    "live_checkout_runs": LiveTable(bursts.start_burst_watch, ("warehouse_orders",)),
}
_LARGE_STATE_TABLES = {"live_orders", "live_quality_log", "live_daily_revenue"}


def start_live_table(
    name: str,
    source: Warehouse,
    target: Warehouse,
    every: str | None = None,
    **options: str | int
) -> StreamingQuery:
    """Start the query that maintains one of the `LIVE_TABLES` in `target` from `source` tables."""
    spec = LIVE_TABLES[name]
    streams = [source.stream(table, **options) for table in spec.streams]
    with room_for(source, *(spec.streams if name in _LARGE_STATE_TABLES else ())):
        return spec.start(
            *streams, *[source[table] for table in spec.at_rest], target, every=every
        )
