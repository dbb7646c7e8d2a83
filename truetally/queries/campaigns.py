"""Queries on campaign-level spend."""

from pyspark.sql import DataFrame, SparkSession

from truetally.plans import campaigns
from truetally.queries import snippets as sql
from truetally.sources.warehouse import Warehouse

_CAMPAIGN_DAYS = f"""(
    SELECT channel_id, lower(campaign_name) AS campaign, spend_date,
           {sql.total("net_spend")} AS day_spend, max(abs(raw_spend)) AS largest_raw
    FROM warehouse_spend GROUP BY ALL
)"""

CAMPAIGN_SPEND_CARRYOVER_SQL = f"""
WITH days AS {_CAMPAIGN_DAYS}
SELECT channel_id, campaign, today.spend_date, today.day_spend,
       sum(past.day_spend * pow(0.5, today.spend_date - past.spend_date)) AS carried_spend
FROM days AS today JOIN days AS past USING (channel_id, campaign)
WHERE past.spend_date <= today.spend_date
GROUP BY ALL
"""


def campaign_spend_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's adstock: spend carried forward with a one-day half-life."""
    return campaigns.compute_adstock(Warehouse(spark, data_dir)["warehouse_spend"])


CAMPAIGN_SPEND_INTERRUPTIONS_SQL = f"""
WITH days AS {_CAMPAIGN_DAYS}, calendar AS (
    SELECT channel_id, campaign,
           unnest(generate_series(min(spend_date), max(spend_date), INTERVAL 1 DAY))::DATE
               AS spend_date
    FROM days GROUP BY channel_id, campaign
), kinds AS (
    SELECT channel_id, campaign, spend_date,
           CASE WHEN largest_raw IS NULL THEN 'missing' WHEN largest_raw = 0 THEN 'zero' END
               AS kind,
           spend_date - (
               row_number() OVER (PARTITION BY channel_id, campaign, kind ORDER BY spend_date)
           )::INT AS run
    FROM calendar LEFT JOIN days USING (channel_id, campaign, spend_date)
)
SELECT channel_id, campaign, min(spend_date) AS first_date, max(spend_date) AS last_date, kind,
       count(*)::INT AS days
FROM kinds WHERE kind IS NOT NULL GROUP BY channel_id, campaign, kind, run
"""


def campaign_spend_interruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each campaign's spend, classified as zero spend or missing data."""
    return campaigns.find_spend_gaps(Warehouse(spark, data_dir)["warehouse_spend"])


CAMPAIGN_SPEND_SPIKES_SQL = f"""
WITH days AS {_CAMPAIGN_DAYS}
SELECT channel_id, campaign, today.spend_date, today.day_spend, count(*)::INT AS baseline_days,
       sum(past.day_spend)::DOUBLE / count(*) AS baseline_mean
FROM days AS today JOIN days AS past USING (channel_id, campaign)
WHERE today.spend_date - past.spend_date BETWEEN 1 AND 14
GROUP BY channel_id, campaign, today.spend_date, today.day_spend
HAVING count(*) >= 7 AND sum(past.day_spend) > 0
   AND today.day_spend * count(*) > 3 * sum(past.day_spend)
"""


def campaign_spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days above 3x a campaign's trailing 14-day mean spend, to catch overspend or typos."""
    return campaigns.find_spend_spikes(Warehouse(spark, data_dir)["warehouse_spend"])


CAMPAIGN_SPEND_SUMMARY_SQL = f"""
SELECT channel_name, min(campaign_name) AS campaign_name,
       min(day) AS first_date, max(day) AS last_date,
       count(DISTINCT day) FILTER (raw_spend > 0) AS active_days,
       {sql.total("raw_spend")} AS total_raw_spend, {sql.total("net_spend")} AS total_net_spend,
       {sql.total("raw_spend - net_spend")} AS raw_minus_net,
       sum(net_spend)::DOUBLE
           / nullif(sum(sum(net_spend)) OVER (PARTITION BY channel_name), 0)::DOUBLE
           AS channel_share
FROM {sql.SPEND_WITH_CHANNEL} AS spend
GROUP BY channel_name, lower(spend.campaign_name)
"""


def campaign_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spend by channel and campaign, before and after credits."""
    tables = Warehouse(spark, data_dir)
    return campaigns.summarize_campaigns(tables["warehouse_spend"], tables["channels"])
