"""Multi-start k-means for low-dimensional, standardized features.

A single run often converges to a poor local optimum, especially when a very large account pulls a
centre towards itself. MLlib would rescan the data for every start, and its result depends on the
partitioning. Here all starts share each pass over a grid histogram of the points, and the best is
then refined on the points themselves. Only integers are summed, so the centres are deterministic.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from truetally.functions.draws import exponential_variate
from truetally.sources.scratch import materialize

Centres = list[list[float]]

_CELLS_PER_UNIT = 25
# Point coordinates are stored as fixed-point integers, in millionths of a unit.
_STEPS_PER_CELL = 40_000

# A start has converged when an iteration reduces its cost by less than this fraction. The current
# best start uses the tighter final tolerance.
_TOLERANCE = 1e-2
_FINAL_TOLERANCE = 2e-4


class _Trial(NamedTuple):
    """The state of one start: its cost (sum of squared distances) and its centres."""

    cost: float
    centres: Centres

    def improves_on(self, previous: "_Trial", best: "_Trial") -> bool:
        return self.cost < previous.cost * (
            1 - (_FINAL_TOLERANCE if self == best else _TOLERANCE)
        )


def nearest_centre(features: Sequence[Column], centres: Column) -> Column:
    """Return a struct with the nearest centre's squared `distance` and array index (`number`)."""

    def distance_with_index(centre: Column, index: Column) -> Column:
        distance = sum((value - centre[dim]) ** 2 for dim, value in enumerate(features))
        return F.struct(distance.alias("distance"), index.alias("number"))

    return F.array_min(F.transform(centres, distance_with_index))


def fit_centres(
    df: DataFrame,
    features: Sequence[Column],
    k: int,
    num_starts: int = 12,
    seed: int = 42,
) -> Centres:
    """Return the lowest-cost centres found; fewer than `k` if there are too few distinct points."""
    dims = [f"x{dim}" for dim in range(len(features))]
    fixed_point = [
        F.round(x * _CELLS_PER_UNIT * _STEPS_PER_CELL).cast("long") for x in features
    ]
    counts = (
        df.select(fixed_point)
        .toDF(*dims)
        .groupBy(dims)
        .agg(F.count("*").alias("weight"))
    )
    points = materialize(counts)
    cell_keys = [
        F.round(F.col(dim) / _STEPS_PER_CELL).cast("long").alias(dim) for dim in dims
    ]
    cells = materialize(points.groupBy(cell_keys).agg(F.sum("weight").alias("weight")))

    coarse_centres = _run_until_converged(
        cells, dims, _init_centres(cells, dims, k, num_starts, seed)
    )
    warm_start = [
        [value * _STEPS_PER_CELL for value in centre] for centre in coarse_centres
    ]
    centres = _run_until_converged(
        points, dims, {"best": warm_start} if warm_start else {}
    )
    return [
        [value / _CELLS_PER_UNIT / _STEPS_PER_CELL for value in centre]
        for centre in centres
    ]


def _run_until_converged(
    points: DataFrame, dims: Sequence[str], starts: Mapping[str, Centres]
) -> Centres:
    """Iterate each start until it converges and return the lowest-cost centres."""
    trials = {start: _Trial(math.inf, centres) for start, centres in starts.items()}
    active = list(trials)
    while active:
        previous = {start: trials[start] for start in active}
        trials |= _update_centres(points, dims, previous)
        best = min(trials.values())
        active = [
            start
            for start in active
            if trials[start].improves_on(previous[start], best)
        ]
    return min(trials.values()).centres if trials else []


def _update_centres(
    points: DataFrame, dims: Sequence[str], trials: Mapping[str, _Trial]
) -> dict[str, _Trial]:
    """Run one Lloyd iteration for all starts, moving each centre to its cluster's weighted mean."""
    centres_json = F.lit(
        json.dumps({start: trial.centres for start, trial in trials.items()})
    )
    centres_by_start = F.explode(
        F.from_json(centres_json, "map<string, array<array<double>>>")
    )

    def exact_weighted_sum(col_name: str) -> Column:
        truncated = F.col(col_name).cast("long").cast("decimal(20,0)")
        return F.sum(F.col("weight") * truncated).cast("double")

    mean = F.array(*[exact_weighted_sum(dim) / F.sum("weight") for dim in dims])
    clusters = (
        points.select("*", centres_by_start.alias("start", "centres"))
        .withColumn("nearest", nearest_centre(list(map(F.col, dims)), F.col("centres")))
        .groupBy("start", "nearest.number")
        .agg(mean.alias("centre"), exact_weighted_sum("nearest.distance").alias("cost"))
    )
    updated = dict.fromkeys(trials, _Trial(0, []))
    for start, _, centre, cost in sorted(clusters.collect()):
        updated[start] = _Trial(
            updated[start].cost + cost, [*updated[start].centres, centre]
        )
    return updated


def _init_centres(
    cells: DataFrame, dims: Sequence[str], k: int, num_starts: int, seed: int
) -> dict[str, Centres]:
    """Draw a weighted sample of `k` cells per start. Odd-numbered starts favour outlying cells."""
    candidates = cells.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.lit(num_starts)))
    )
    distance_factor = 1 + sum(F.col(dim) * F.col(dim) for dim in dims)
    sample_weight = F.col("weight") * F.pow(distance_factor, F.col("start") % 2)
    sort_key = exponential_variate(F.lit(seed), "start", *dims) / sample_weight
    rank = F.row_number().over(Window.partitionBy("start").orderBy(sort_key, *dims))
    sampled = candidates.withColumn("place", rank).filter(F.col("place") <= k)

    centres = defaultdict(list)
    for start, *centre in sorted(sampled.select("start", *dims).collect()):
        centres[str(start)].append(centre)
    return centres
