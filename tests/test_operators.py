"""Compare the generic operators with brute-force reference implementations in plain Python."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, create_df, rows, settings
from truetally.operators import skew
from truetally.operators.broadcasting import (
    MAX_PREFILTER_HASHES_SETTING,
    prefilter_by_hash,
    distinct_values_by_hash,
)
from truetally.operators.components import connected_components
from truetally.operators.daily_series import (
    find_consecutive_day_runs,
    geometric_adstock,
)
from truetally.operators.duplicates import deduplicate_rows
from truetally.operators.medians import exact_medians
from truetally.operators.numbering import (
    with_row_numbers,
    running_total,
    with_previous_row,
)
from truetally.operators.outliers import remove_upper_outliers, is_upper_outlier
from truetally.operators.sessions import with_session_start


def skewed_keys(count: int, seed: int = 0) -> list[str | None]:
    rng = random.Random(seed)
    return [rng.choice(["hot", None, f"k{rng.randrange(count)}"]) for _ in range(count)]


def test_deduplicate_rows_keeps_an_original_row(spark):
    values = [
        ("a", "B"),
        ("A", "b"),
        ("A", "b"),
        ("a", None),
        ("a", ""),
        (" a", "b"),
        ("á", "b"),
    ]
    deduplicated_df = deduplicate_rows(create_df(spark, "x string, y string", values))
    assert set(rows(deduplicated_df)) == {
        ("A", "b", 3),
        *[(*row, 1) for row in values[3:]],
    }
    assert {
        row.copies for row in deduplicate_rows(deduplicated_df.drop("copies")).collect()
    } == {1}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_skewed_lookup_matches_plain_join(spark, either_plan, how):
    facts = create_df(spark, "n int, key string", list(enumerate(skewed_keys(200))))
    keys = ["hot", None, *[f"k{n}" for n in range(100)]]
    lookup = create_df(
        spark, "key string, label string", [(key, f"of {key}") for key in keys]
    )
    assert row_multiset(
        skew.join_skewed_lookup(facts, lookup, ["key"], how)
    ) == row_multiset(facts.join(lookup, "key", how))


def test_hot_key_is_spread_across_partitions(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    facts = spark.range(0, 240_000, 1, 8).select(key)
    lookup = spark.range(-1, 240_000).toDF("key")
    no_broadcast_or_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_broadcast_or_aqe_conf):
        for result in (
            skew.join_skewed_lookup(facts, lookup, ["key"], "inner"),
            skew.with_key_totals(facts, ["key"], {"n": F.count("*")}).filter("n > 0"),
        ):
            partition_sizes = [
                row[1] for row in rows(result.groupBy(F.spark_partition_id()).count())
            ]
            assert sum(partition_sizes) == 240_000
            assert max(partition_sizes) < 30_000


def test_join_skewed_lookup_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew.join_skewed_lookup(
            spark.range(3), create_df(spark, "id int", [(1,)]), ["id"], "inner"
        )


def test_with_key_totals_groups_null_keys_together(spark, either_plan):
    keys = skewed_keys(200)
    df = create_df(spark, "key string", [(key,) for key in keys])
    counts_df = skew.with_key_totals(df, ["key"], {"n": F.count("*")})
    assert row_multiset(counts_df) == Counter((key, keys.count(key)) for key in keys)


@pytest.mark.parametrize(("limit", "candidates"), [("3", 30), ("2", 100)])
def test_prefilter_by_hash_broadcasts_only_within_limit(spark, limit, candidates):
    with settings(spark, {MAX_PREFILTER_HASHES_SETTING: limit}):
        candidates_df, unmatched_df = prefilter_by_hash(
            spark.range(100), F.col("id") % 10, spark.range(3)
        )
    assert (candidates_df.count(), unmatched_df.count()) == (
        candidates,
        100 - candidates,
    )


@pytest.mark.parametrize("limit", ["3", "2"])
def test_distinct_values_by_hash_with_and_without_broadcast(spark, limit):
    hashes = create_df(spark, "hash long", [(0,), (0,), (75,)])
    row_hash = F.expr("if(id < 35, 0, id)")
    tens = F.expr("id div 10").alias("tens")
    conf = {
        MAX_PREFILTER_HASHES_SETTING: limit,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        result = distinct_values_by_hash(spark.range(100), tens, row_hash, hashes)
        assert sorted(rows(result)) == [(0,), (1,), (2,), (3,), (7,)]


def test_repeat_rows_spreads_large_counts_across_partitions(spark):
    counts = {"none": 0, "one": 1, "chunk": 10_000, "many": 200_001}
    repeated_df = skew.repeat_rows(
        create_df(spark, "key string, n long", list(counts.items())), "n"
    )
    assert dict(rows(repeated_df.groupBy("key").count())) == +Counter(counts)
    assert (
        repeated_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 100_000
    )


def test_row_numbers_are_consecutive_across_uneven_partitions(spark):
    uneven_df = spark.range(0, 1000, 1, 7).filter(
        "id < 100 OR id % 13 = 0 AND id > 600"
    )
    numbered_rows = rows(with_row_numbers(uneven_df, "n", start=10).orderBy("id"))
    assert [row[0] for row in numbered_rows] == list(range(10, 10 + uneven_df.count()))


def test_running_total_accumulates_across_blocks(spark):
    values = [
        (key, position, position % 5) for key in "ab" for position in range(-20, 40, 3)
    ]
    df = create_df(spark, "key string, place int, value int", values)
    totals = running_total(df, ["key"], F.floor(F.col("place") / 7), "place", "value")
    for key, position, _, cumulative_sum, key_total in rows(totals):
        assert cumulative_sum == sum(
            row[2] for row in values if row[0] == key and row[1] <= position
        )
        assert key_total == sum(row[2] for row in values if row[0] == key)
    assert totals.count() == len(values)


def test_with_previous_row_pairs_each_distinct_row_with_its_predecessor(
    spark, either_plan
):
    rng = random.Random(2)
    values = [(rng.choice("aaabbcdefghij"), rng.randrange(30)) for _ in range(50)]
    paired_df = with_previous_row(
        create_df(spark, "key string, place int", values), ["key"], ["place"]
    )
    expected = [
        (*row, prev[1])
        for prev, row in pairwise(sorted(set(values)))
        if prev[0] == row[0]
    ]
    assert sorted(rows(paired_df.select("key", "place", "previous.place"))) == expected


def test_exact_medians(spark):
    rng = random.Random(3)
    groups = {
        key: [
            Decimal(rng.choice([5, 5, rng.randrange(-(10**6), 10**6)])) / 100
            for _ in range(key)
        ]
        for key in range(1, 40)
    }
    values = [(key, value) for key, group in groups.items() for value in [*group, None]]
    medians = exact_medians(
        create_df(spark, "key int, v decimal(10,2)", values), ["key"], "v"
    )
    expected = [(key, key, statistics.median(group)) for key, group in groups.items()]
    assert sorted(rows(medians)) == expected


@pytest.mark.parametrize(
    ("amounts", "outliers"),
    [
        (["0.10"], 0),
        (["0.10"] * 30, 0),
        (["99999999.99"] * 30, 0),
        # With nine equal values, the tenth is exactly three standard deviations from the mean.
        (["0.10"] * 9 + ["7.33"], 0),
        (["-0.10"] * 10 + ["7.33"], 1),
        (["99999999.98"] * 10 + ["99999999.99"], 1),
        (["50.00"] * 30 + ["-900.00"], 0),
    ],
)
def test_outlier_threshold_is_exact(spark, amounts, outliers):
    df = create_df(
        spark, "v decimal(10,2)", [(Decimal(amount),) for amount in amounts] + [(None,)]
    )
    assert df.filter(is_upper_outlier(df, "v", 3)).count() == outliers


def reference_sigma_clip(amounts: list[Decimal]) -> tuple[int, int, int]:
    remaining, passes = [Fraction(amount) for amount in amounts], 0
    while True:
        mean, variance = statistics.mean(remaining), statistics.pvariance(remaining)
        inliers = [
            value
            for value in remaining
            if value <= mean or (value - mean) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(remaining):
            return passes, len(remaining), len(amounts) - len(remaining)
        remaining, passes = inliers, passes + 1


def test_sigma_clipping_iterates_until_convergence(spark):
    rng = random.Random(4)
    groups = {
        "ladder": [Decimal(1)] * 200
        + [Decimal(3) ** power / 100 for power in range(5, 21)],
        "steep": [Decimal(0)] * 12 + [Decimal(4) ** power / 100 for power in range(17)],
        "low outliers": [
            Decimal(-9000),
            Decimal(-400),
            *map(Decimal, range(90)),
            Decimal(7000),
        ],
        "flat": [Decimal(5)] * 3,
    }
    for index in range(20):
        groups[f"tail {index}"] = [
            round(
                Decimal(rng.lognormvariate(3, 2) * rng.choice([1] * index + [-1, 1])), 2
            )
            for _ in range(150)
        ]
    values = [(key, value) for key, group in groups.items() for value in group]
    df = create_df(spark, "key string, v decimal(10,2)", values)
    clipped_df = remove_upper_outliers(df, "key", "v", 3)
    actual = {
        row.key: (row.passes, row.kept, row.removed) for row in clipped_df.collect()
    }
    assert actual == {key: reference_sigma_clip(group) for key, group in groups.items()}
    assert actual["steep"][0] > 8


def reference_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    components = {}
    for left, right in edges:
        if left != right:
            merged = components.get(left, {left}) | components.get(right, {right})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def test_connected_components_on_chain_star_and_random_graphs(spark, either_plan):
    rng = random.Random(5)
    chain_edges = list(pairwise(rng.sample(range(200), 200)))
    star_edges = [(350, leaf) for leaf in range(300, 400)]
    random_edges = [
        (rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(110)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *chain_edges[:5], (900, 900)]
    components_df = connected_components(create_df(spark, "a int, b int", edges))
    assert sorted(rows(components_df)) == sorted(
        reference_connected_components(edges).items()
    )


@pytest.mark.parametrize("retention", [0.01, 0.5, 0.99])
def test_geometric_adstock_matches_daily_recurrence(spark, retention):
    rng = random.Random(6)
    start_date = date(1968, 1, 1)
    active_days = [
        n for n in range(4000) if rng.random() < 0.6 and not 2000 <= n < 3000
    ]
    spend_by_day = {n: rng.uniform(-50, 1e6) for n in active_days}
    expected, adstock = {}, 0.0
    for n in range(4000):
        adstock = spend_by_day.get(n, 0.0) + retention * adstock
        if n in spend_by_day:
            expected[start_date + timedelta(n)] = adstock
    values = [
        ("k", start_date + timedelta(n), amount) for n, amount in spend_by_day.items()
    ]
    daily_df = create_df(spark, "key string, day date, spent double", values)
    result = daily_df.select(
        "day", geometric_adstock(["key"], "day", F.col("spent"), F.lit(retention))
    )
    assert dict(rows(result)) == pytest.approx(expected, rel=1e-12)


def test_consecutive_day_runs_split_on_gaps_and_state_changes(spark):
    state_by_day = {1: "a", 2: "a", 3: "b", 4: None, 7: "b", 9: "b", 10: "b"}
    values = [("k", date(2024, 1, day), state) for day, state in state_by_day.items()]
    daily_df = create_df(spark, "key string, day date, state string", values)
    runs = find_consecutive_day_runs(
        daily_df, ["key"], "day", F.col("state"), absent="gap"
    ).collect()
    assert sorted(
        (run.first_date.day, run.last_date.day, run.kind, run.days) for run in runs
    ) == [
        (1, 2, "a", 2),
        (3, 3, "b", 1),
        (5, 6, "gap", 2),
        (7, 7, "b", 1),
        (8, 8, "gap", 1),
        (9, 10, "b", 2),
    ]


def test_new_session_starts_only_when_gap_exceeds_timeout(spark, either_plan):
    rng = random.Random(7)
    start_time = datetime(1969, 12, 31, 20)
    events = [
        (
            rng.choice("aaaaaabbbcdefg"),
            start_time + timedelta(seconds=rng.choice([300, 301]) * step),
        )
        for step in rng.choices(range(100), k=90)
    ]
    expected = Counter()
    session_by_key = defaultdict(list)
    for key, event_time in sorted(events):
        session = session_by_key[key]
        if session and event_time - session[-1] > timedelta(minutes=10):
            session.clear()
        session.append(event_time)
        expected[key, event_time, session[0]] += 1
    df = create_df(spark, "key string, at timestamp_ntz", events)
    assert row_multiset(with_session_start(df, ["key"], "at", 600)) == expected
