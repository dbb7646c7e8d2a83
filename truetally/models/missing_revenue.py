"""Imputation of missing order revenue from per-product medians.

Product is the strongest predictor of order value, and the median minimizes absolute error. It is
also robust to the outliers and negative amounts in the stored orders.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truetally.functions.calendar import timestamp_ntz_literal
from truetally.functions.text import strip_white_space
from truetally.operators.medians import exact_medians
from truetally.operators.skew import join_skewed_lookup

# Shrinkage strength. A small sample's median may itself be a bulk order or an error, so it is
# shrunk towards the global median, more strongly for smaller samples and larger deviations.
_DOUBT = 0.05

# Empty product names are treated as null, which frees the empty key for the global median.
_GLOBAL_GROUP_KEY = ""


def estimate_revenue(orders: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Return the orders outside the training set, with an `estimated_revenue` column.

    These are all orders with null revenue, plus orders at or after `training_cutoff`, whose actual
    revenue can be used to evaluate the estimate.
    """
    product_key = F.nullif(
        F.lower(strip_white_space("product")), F.lit(_GLOBAL_GROUP_KEY)
    )
    keyed_orders = orders.withColumn("product_key", product_key)
    is_training = F.isnotnull("revenue") & (
        F.col("order_timestamp") < timestamp_ntz_literal(training_cutoff)
    )
    group_keys = F.explode(F.array("product_key", F.lit(_GLOBAL_GROUP_KEY)))
    training_orders = keyed_orders.filter(is_training).withColumn(
        "product_key", group_keys
    )

    medians = exact_medians(training_orders, ["product_key"], "revenue")
    global_median = (
        medians.filter(F.col("product_key") == _GLOBAL_GROUP_KEY)
        .select("median")
        .scalar()
    )
    scoring_orders = join_skewed_lookup(
        keyed_orders.filter(~is_training), medians, ["product_key"], "left"
    )
    prior = F.coalesce("shop_median", F.lit(0))
    deviation = (F.col("median") - prior).cast("double")
    credibility = 1 / (
        1 + _DOUBT * F.zeroifnull(F.try_divide(deviation, prior)) ** 2 / F.pow("n", 3)
    )
    estimate = prior + F.zeroifnull(credibility * deviation)
    return scoring_orders.withColumn("shop_median", global_median).select(
        *orders.columns, estimate.cast("double").alias("estimated_revenue")
    )
