"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. Null and empty texts pass through to
packing, where each becomes a single end token. See the operator docstrings for how ties and
duplicates are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truetally.llm.decontamination import drop_contaminated
from truetally.llm.line_dedup import drop_repeated_lines
from truetally.llm.near_dedup import drop_near_duplicates
from truetally.llm.quality import drop_low_quality
from truetally.llm.queries import packing_layout, build_quality_model, read_table
from truetally.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    The classifier is trained on the labelled documents in `sf_dir`. If there are no labels, all
    documents are kept.
    """
    return drop_low_quality(docs, build_quality_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, drop documents this empties, and update `n_chars` if present."""
    deduped_df = drop_repeated_lines(docs, keep_emptied=False)
    if "n_chars" not in docs.columns:
        return deduped_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the lowest-ID row in each cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
