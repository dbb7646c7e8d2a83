"""The channel dimension and helpers for joining facts to it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truetally.domain import CHANNEL_IDS, CHANNEL_NAMES
from truetally.operators.broadcasting import broadcast_if_small
from truetally.operators.frames import literal_rows
from truetally.schemas import CHANNELS


def standard_channels(spark: SparkSession) -> DataFrame:
    """Return the channel dimension used to seed a new warehouse."""
    return literal_rows(
        spark,
        [(channel_id, name) for name, channel_id in CHANNEL_IDS.items()],
        CHANNELS,
    )


def standard_channel_ids(channels: DataFrame) -> dict[str, int]:
    """Map each of the four standard channel names to its lowest id in `channels`, if present."""
    standard = channels.filter(F.col("channel_name").isin(*CHANNEL_NAMES))
    return dict(standard.groupBy("channel_name").agg(F.min("channel_id")).collect())


def with_channel_name(
    facts: DataFrame, channels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `channel_name`. The join key is heavily skewed, so facts must not be shuffled on it."""
    return facts.join(broadcast_if_small(channels), "channel_id", how).select(
        *facts.columns, "channel_name"
    )


def sum_by_channel_name(
    totals: DataFrame, channels: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Roll up totals per `channel_id` and `keys` to channel name, dropping unknown ids.

    Facts are pre-aggregated by id, so the join involves only a few rows.
    """
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in totals.drop("channel_id", *keys).schema
    ]
    return totals.join(channels, "channel_id").groupBy(*keys, "channel_name").agg(*sums)
