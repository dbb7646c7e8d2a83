"""Anomaly ranking for orders that pass all data quality rules.

The model builds one histogram per order feature (Goldstein and Dengel, "Histogram-based Outlier
Score", 2012). An order's score is the sum of each feature value's rarity, in bits, relative to that
feature's most common value, so every score can be explained by its features.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truetally.functions.calendar import month_start
from truetally.operators.broadcasting import MAX_DIMENSION_ROWS
from truetally.operators.medians import exact_medians
from truetally.operators.numbering import with_row_numbers
from truetally.operators.skew import join_skewed_lookup
from truetally.plans.quality_report import with_trusted_flag
from truetally.schemas import MONEY, STAGING_ORDERS, MAX_COLUMN_LENGTHS
from truetally.sources.scratch import materialize


def rank_unusual_orders(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Rank the standardized orders flagged as trusted by the quality report, most unusual first."""
    trusted = materialize(
        with_trusted_flag(staged, as_of)
        .filter("trusted")
        .withColumns(
            {
                "product_key": F.lower("product"),
                "amount": F.col("revenue_clean").try_cast(MONEY),
            }
        )
    )
    product_medians = exact_medians(trusted, ["product_key"], "amount")
    features = _anomaly_features()
    json_columns = {
        f"_{name}": F.to_json(F.array(value)) for name, value in features.items()
    }
    with_medians = join_skewed_lookup(trusted, product_medians, ["product_key"], "left")
    with_features = materialize(
        with_medians.withColumns(json_columns).select(
            *STAGING_ORDERS.names, *json_columns
        )
    )

    scores = {name: F.col(f"_{name}_bits") for name in features}
    rarest = F.greatest(
        *[
            F.struct(score.alias("bits"), F.lit(name).alias("trait"))
            for name, score in scores.items()
        ]
    )
    scored = _with_rarity(with_features, list(json_columns)).select(
        *STAGING_ORDERS.names,
        F.round(sum(scores.values()), 6).alias("anomaly_score"),
        rarest["trait"].alias("rarest_trait"),
    )
    return with_row_numbers(
        scored.orderBy(F.desc("anomaly_score"), "transaction_id"), "anomaly_rank"
    )


def _anomaly_features() -> dict[str, Column]:
    def mask_digits(column: str) -> Column:
        return F.regexp_replace(column, "[0-9]+", "9")

    def extract_id_format(column: str) -> Column:
        return F.struct(mask_digits(column), F.length(column))

    # A missing or overlong product is a single anomaly, so it must not also raise the amount score.
    log_ratio_bucket = F.round(2 * F.log2(F.try_divide("revenue_clean", "median")))
    is_valid_product = F.length("product").between(1, MAX_COLUMN_LENGTHS["product"])
    return {
        "amount_for_product": F.coalesce(log_ratio_bucket.cast("int"), F.lit(0)),
        "amount_format": mask_digits("revenue"),
        "order_month": month_start("order_timestamp_clean"),
        "order_hour": F.hour("order_timestamp_clean"),
        "product": F.when(is_valid_product, F.floor(F.log2("n") / 2)),
        "transaction_id_format": extract_id_format("transaction_id"),
        "customer_id_format": extract_id_format("customer_id"),
    }


def _with_rarity(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add `<name>_bits` for each column: log2 of its mode's count over the row value's count."""
    values = df.select(F.posexplode(F.array(*columns)).alias("trait", "value"))
    counts = materialize(values.groupBy("trait", "value").count())
    # Count a long value as several dimension rows when estimating broadcast size.
    weighted_row_count = F.sum(1 + F.octet_length("value") / 100)
    feature_stats = counts.groupBy("trait").agg(F.max("count"), weighted_row_count)
    stats_by_index = {row.trait: row[1:] for row in feature_stats.collect()}
    for index, name in enumerate(columns):
        max_count, estimated_size = stats_by_index.get(index, (1, 0))
        bits = F.log2(max_count / F.col("count")).alias(f"{name}_bits")
        rarity = counts.filter(F.col("trait") == index).select(
            F.col("value").alias(name), bits
        )
        if estimated_size <= MAX_DIMENSION_ROWS:
            df = df.join(F.broadcast(rarity), name)
        else:
            df = join_skewed_lookup(df, rarity, [name], "inner")
    return df
