"""Model-based queries. Those with a cutoff date hold out later orders as a test set."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from truetally.models.anomalies import rank_unusual_orders
from truetally.models.budget import fit_response_curves, recommend_budget
from truetally.models.demand import fit_spend_response
from truetally.models.forecast import forecast_revenue
from truetally.models.missing_revenue import estimate_revenue
from truetally.models.repeat_purchase import score_customers
from truetally.models.segments import segment_customers
from truetally.plans.channel_reports import daily_totals_by_channel_name
from truetally.queries import snippets as sql
from truetally.queries.defaults import AS_OF
from truetally.sources.warehouse import Warehouse

SPEND_RESPONSE_FIT_SQL = f"""
SELECT channel_name, count(*) AS days,
       if(count(DISTINCT spend) > 1, regr_intercept(revenue, spend), NULL) AS baseline_revenue,
       if(count(DISTINCT spend) > 1, regr_slope(revenue, spend), NULL) AS marginal_roas,
       if(count(DISTINCT spend) > 1 AND count(DISTINCT revenue) > 1, corr(revenue, spend) ^ 2, NULL)
           AS r_squared
FROM {sql.CHANNEL_DAYS}
WHERE revenue IS NOT NULL AND spend IS NOT NULL
GROUP BY channel_name
"""


def spend_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate marginal ROAS per channel by regressing daily revenue on daily spend."""
    return fit_spend_response(
        daily_totals_by_channel_name(*Warehouse(spark, data_dir).facts())
    )


def forecast_daily_revenue(
    spark: SparkSession, data_dir: str, start_date: date = date(2024, 6, 3)
) -> DataFrame:
    """Forecast 28 days of revenue per channel as a baseline for detecting anomalies in reports."""
    return forecast_revenue(*Warehouse(spark, data_dir).facts(), start_date)


def recommend_channel_budget(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    budget: Decimal | None = None,
) -> DataFrame:
    """Allocate a four-week ad budget across channels, given lagged and diminishing returns."""
    orders_df, spend_df, channels_df = Warehouse(spark, data_dir).facts()
    daily_df = daily_totals_by_channel_name(orders_df, spend_df, channels_df)
    return recommend_budget(
        fit_response_curves(daily_df, as_of.date(), channels=channels_df), budget
    )


def estimate_missing_revenue(
    spark: SparkSession, data_dir: str, train_cutoff: datetime = datetime(2024, 6, 1)
) -> DataFrame:
    """Impute missing order revenue to estimate how much revenue is underreported."""
    return estimate_revenue(
        Warehouse(spark, data_dir)["warehouse_orders"], train_cutoff
    )


def customer_segments(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 7, 1)
) -> DataFrame:
    """Cluster customers into four campaign segments by recency, frequency and monetary value."""
    return segment_customers(
        Warehouse(spark, data_dir)["warehouse_orders"], cutoff_date
    )


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 5, 1)
) -> DataFrame:
    """Predict each customer's probability of a repeat purchase within 60 days."""
    return score_customers(Warehouse(spark, data_dir)["warehouse_orders"], cutoff_date)


def order_anomaly_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank staged orders that pass every rule by anomaly score, with a reason for each."""
    return rank_unusual_orders(Warehouse(spark, data_dir)["staging_orders"], as_of)
