"""Expressions that map raw channel values from the exports to canonical names and ids."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from truetally.domain import CHANNEL_NAMES, PAID_CHANNEL_NAMES
from truetally.functions.parsing import match_canonical_name
from truetally.schemas import LONG


def channel_name(text: Column | str) -> Column:
    """Normalize an order or alert channel, ignoring case and outer spaces but not underscores."""
    return match_canonical_name(F.trim(text), CHANNEL_NAMES)


def paid_channel_name(text: Column | str) -> Column:
    """Normalize a spend row's paid channel. The ad platforms use `_` in place of spaces."""
    return match_canonical_name(F.translate(F.trim(text), "_", " "), PAID_CHANNEL_NAMES)


def channel_id(name: Column, ids_by_name: Mapping[str, int]) -> Column:
    """Look up the id of a canonical channel name, returning null if it is unknown."""
    id_expr = F.lit(None).cast(LONG)
    for known_name, known_id in ids_by_name.items():
        id_expr = F.when(name == known_name, known_id).otherwise(id_expr)
    return id_expr
