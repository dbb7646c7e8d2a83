"""Upsert a batch of cleaned rows into the stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truetally.operators.broadcasting import intersect_hashes, prefilter_by_hash
from truetally.operators.frames import union_all
from truetally.operators.numbering import with_row_numbers
from truetally.operators.skew import join_skewed_lookup, with_key_totals
from truetally.plans.channels import sum_by_channel_name
from truetally.schemas import MONEY_TOTAL, ORDERS, SPEND
from truetally.sources.scratch import materialize

_KEY = ["_key"]


def order_key() -> Column:
    """Return the merge key for orders: the lowercased transaction id."""
    return F.lower("transaction_id")


def campaign_day() -> Column:
    """Return the merge key for spend: date, channel and lowercased campaign name."""
    campaign = F.lower("campaign_name").alias("campaign")
    return F.struct(
        "spend_date", F.col("channel_id").cast("long").alias("channel_id"), campaign
    )


def overlap(stored: DataFrame, incoming: DataFrame, key: Column) -> DataFrame:
    """Return the materialized key hashes common to both sides. Only their rows need a shuffle.

    Pass the result as `shared` to other steps on the same inputs to avoid recomputing it.
    """
    return intersect_hashes(
        stored.select(F.xxhash64(key)), incoming.select(F.xxhash64(key))
    )


def find_matching_rows(
    stored: DataFrame,
    incoming: DataFrame,
    key: Column,
    names: Sequence[str] | None = None,
    shared: DataFrame | None = None,
) -> DataFrame:
    """Return stored rows whose key is in `incoming`, pruning to columns `names` before the join."""
    shared = overlap(stored, incoming, key) if shared is None else shared
    keys, _ = _split_merge_candidates(incoming.select(key.alias("_key")), shared)
    candidates, _ = _split_merge_candidates(
        stored.select(*(names or stored.columns), key.alias("_key")), shared
    )
    return join_skewed_lookup(candidates, keys.distinct(), _KEY, "left_semi").drop(
        "_key"
    )


def without(stored: DataFrame, withdrawn: DataFrame, key: Column) -> DataFrame:
    """Return stored rows whose key is not in `withdrawn` (an anti join)."""
    keys = withdrawn.select(key.alias("_key")).distinct()
    return join_skewed_lookup(
        stored.withColumn("_key", key), keys, _KEY, "left_anti"
    ).drop("_key")


def _split_merge_candidates(
    keyed: DataFrame, shared: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and non-matching rows, which can skip the shuffle."""
    return prefilter_by_hash(keyed, F.xxhash64("_key"), shared, fold=True)


def _upsert_by_key(
    stored: DataFrame,
    incoming: DataFrame,
    key: Column,
    shared: DataFrame | None,
    action: Column,
    **aggregates: Column,
) -> DataFrame:
    """Upsert incoming rows, replacing all stored rows with the same key, and add an `action`.

    Unmatched stored rows are `kept` and unmatched incoming rows are `inserted`. Matched incoming
    rows use the `action` expression, which can read the key's `stored_rows` count and `aggregates`.
    """
    shared = overlap(stored, incoming, key) if shared is None else shared
    stored = stored.withColumn("_key", key)
    incoming = incoming.withColumn("_key", key)
    (stored_candidates, stored_only), (incoming_candidates, incoming_only) = (
        _split_merge_candidates(stored, shared),
        _split_merge_candidates(incoming, shared),
    )
    is_new = F.col("is_new")
    combined = with_key_totals(
        union_all(
            [
                stored_candidates.withColumn("is_new", F.lit(False)),
                incoming_candidates.withColumn("is_new", F.lit(True)),
            ]
        ),
        _KEY,
        {
            "stored_rows": F.count_if(~is_new),
            "delivered": F.bool_or(is_new),
            **aggregates,
        },
    )
    merge_action = (
        F.when(~is_new, "kept")
        .when(F.col("stored_rows") == 0, "inserted")
        .otherwise(action)
    )
    retained = combined.filter(is_new | ~F.col("delivered"))
    return union_all(
        [
            stored_only.withColumn("action", F.lit("kept")),
            incoming_only.select(*stored.columns, F.lit("inserted").alias("action")),
            materialize(
                retained.select(*stored.columns, merge_action.alias("action")).drop(
                    "_key"
                )
            ),
        ]
    )


def merge_orders(
    stored: DataFrame, incoming: DataFrame, shared: DataFrame | None = None
) -> DataFrame:
    """Upsert orders and return all rows with their `action`: kept, inserted, updated or unchanged.

    `incoming` must have one row per transaction id, which replaces all stored rows with that id
    (case-insensitive). Other stored rows are left as is, even if they have data quality issues.
    """
    values = F.struct(*ORDERS.names)
    is_unchanged = (F.col("stored_rows") == 1) & (F.col("stored_values") == values)
    merged = _upsert_by_key(
        stored,
        incoming,
        order_key(),
        shared,
        action=F.when(is_unchanged, "unchanged").otherwise("updated"),
        stored_values=F.min(F.when(~F.col("is_new"), values)),
    )
    return merged.select(*ORDERS.names, "action")


def merge_spend(
    stored: DataFrame,
    incoming: DataFrame,
    first_id: int,
    shared: DataFrame | None = None,
) -> DataFrame:
    """Upsert spend and return all rows with their `action`: kept, inserted or restated.

    Platforms restate a whole campaign day at once, so any incoming row for a campaign day
    replaces all its stored rows. Incoming rows are assigned ids starting at `first_id`.
    """
    numbered = with_row_numbers(incoming, "spend_id", first_id)
    merged = _upsert_by_key(stored, numbered, campaign_day(), shared, F.lit("restated"))
    return merged.select(*SPEND.names, "action")


def revenue_ledger(orders: DataFrame, channels: DataFrame) -> DataFrame:
    """Aggregate daily revenue per channel in a form that supports incremental updates.

    `known_orders` counts orders with non-null revenue, to detect when a total must revert to null.
    """
    daily_totals = orders.groupBy(
        F.to_date("order_timestamp").alias("order_date"), "channel_id"
    ).agg(
        F.sum("revenue").cast(MONEY_TOTAL).alias("total_revenue"),
        F.count("*").alias("order_count"),
        F.count("revenue").alias("known_orders"),
    )
    return sum_by_channel_name(daily_totals, channels, ["order_date"])


def ledger_changes(
    ledger: DataFrame,
    stored: DataFrame,
    incoming: DataFrame,
    channels: DataFrame,
    shared: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of the stored orders' `revenue_ledger` that change when merging `incoming`.

    Only the incoming orders and those they replace are aggregated. The `old` and `new` structs
    hold the daily metrics before and after the merge.
    """
    names = ["order_timestamp", "channel_id", "revenue"]
    replaced = find_matching_rows(stored, incoming, order_key(), names, shared)
    signed_entries = union_all(
        df.withColumns({"in_old": F.lit(old_sign), "in_new": F.lit(new_sign)})
        for df, old_sign, new_sign in [
            (ledger, 1, 1),
            (revenue_ledger(replaced, channels), 0, -1),
            (revenue_ledger(incoming, channels), 0, 1),
        ]
    )

    def aggregate_metrics(sign_column: str) -> Column:
        revenue, order_count, known_orders = (
            F.sum(F.col(name) * F.col(sign_column))
            for name in ("total_revenue", "order_count", "known_orders")
        )
        return F.struct(
            F.when(known_orders > 0, revenue).cast(MONEY_TOTAL).alias("total_revenue"),
            order_count.alias("order_count"),
            known_orders.alias("known_orders"),
        )

    return (
        signed_entries.groupBy("order_date", "channel_name")
        .agg(
            aggregate_metrics("in_old").alias("old"),
            aggregate_metrics("in_new").alias("new"),
        )
        .filter(F.col("old") != F.col("new"))
    )


def filter_revenue_changes(changes: DataFrame) -> DataFrame:
    """Filter `ledger_changes` to rows where the total revenue or order count changed."""
    same_revenue = F.col("old.total_revenue").eqNullSafe(F.col("new.total_revenue"))
    same_count = F.col("old.order_count") == F.col("new.order_count")
    return changes.filter(~(same_revenue & same_count)).select(
        "order_date",
        "channel_name",
        F.col("old.order_count").alias("old_order_count"),
        F.col("new.order_count").alias("new_order_count"),
        F.col("old.total_revenue").alias("old_revenue"),
        F.col("new.total_revenue").alias("new_revenue"),
    )
