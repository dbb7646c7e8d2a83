"""Synthetic documents and reference implementations for the corpus operator tests."""

import random
import re
import zlib
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df
from truetally.llm.columns import MAX_BROADCAST_BYTES_SETTING
from truetally.operators.skew import HOT_KEY_ROWS_SETTING

# Simulate cluster-scale data by lowering the hot-key threshold and disabling broadcasts.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_SETTING: "5",
    MAX_BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Intermediate and output column names used by the operators.
CONFLICTING_COLUMNS = (
    "row document node root rank line place bytes start count score spans removed length words "
    "labels found digest payload group offset sequence_id"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, data: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that expose column name collisions."""
    df = create_df(spark, "doc_id long, text string", data).repartition(num_partitions)
    return with_conflicting_columns(df)


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng.getrandbits(32), 1)
    return " ".join(words)


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def read_sample_rows(sf_dir: str | Path, table: str) -> list[dict]:
    return pyarrow.parquet.read_table(Path(sf_dir) / f"{table}.parquet").to_pylist()


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left and right else 0.0


def classes(
    items: Iterable[Hashable], has_edge: Callable[[object, object], bool]
) -> dict:
    """Map each item to its connected component using brute-force pairwise comparison."""
    components = {item: {item} for item in items}
    for left, right in combinations(list(components), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
